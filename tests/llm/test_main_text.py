import time

from cinewire.llm.main_text import main_text, with_main_text
from tests.llm.rows import table

LONG = "This is a paragraph of the article that is long enough to be judged by itself, with a &amp; b &eacute;."
PLAIN = LONG.replace("&amp;", "&").replace("&eacute;", "é")


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t = "</p>";</script></head><body>
        <header>Site of the day</header><nav><ul><li><a href="/a">the news of the day</a></ul></nav>
        <div class="cookie-notice">We use cookies, and this is what the notice of the site has to say about them.</div>
        <article><h1>The  title</h1><p><b>{LONG}<br><p>Short<!-- no --> one.</p><form>Name <input></form>
        <ul class="share"><li>Send</ul><p>Last&nbsp;one</article>
        <section id="comments"><p>{LONG}</p></section><footer>&copy; us</footer>"""
    assert main_text(page) == f"The title\n{PLAIN}\nShort one.\nLast one"


def test_short_blocks_follow_their_neighbours():
    links = "<p>" + "<a href=x>a long list of links to the other pages of the site</a> " * 2 + "</p>"
    page = f"<div>{links}<p>near links</p>{links}<p>{links}</p></div><div><p>near text</p><p>{LONG}</p></div>"
    assert main_text(page) == f"near text\n{PLAIN}"


def test_wrappers_named_like_asides_keep_the_article():
    article = f"<article class='post comments-open'><h1>Title</h1><p>{LONG}</article>"
    comments = "<ol id=comments><li><article class=comment>I liked the story of the day.</article></ol>"
    for page in (f"<html class=has-sidebar><body>{article}", f"<div class='content-sidebar-wrap'>{article}{comments}</div>",
                 f"<form id=aspnetForm>{article}</form>", f"<main class=has-sidebar>{article}</main>{comments}",
                 f"<form><div class=has-sidebar><h1>Title</h1><p>{LONG}</div><p class=share>Send</form>"):
        assert main_text(page) == f"Title\n{PLAIN}"
    assert main_text(f"<div class=ad>{LONG}</div><article>Short one.</article>") == "Short one."
    posts = "".join(f"<div class=widget>{article}</div>" for _ in range(3))
    assert main_text(posts) == "\n".join([f"Title\n{PLAIN}"] * 3)


def test_linked_headings_and_sentences_stay():
    heading = "<h1><a href=/x>The title of the story</a></h1>"
    assert main_text(f"<article>{heading}<p>{LONG}</article>") == f"The title of the story\n{PLAIN}"
    end = "<p>See <a href=x>the full report of the ministry</a></p><p>Short end.</p>"
    assert main_text(f"<article><p>{LONG}{end}</article>") == f"{PLAIN}\nSee the full report of the ministry\nShort end."
    links = "<li><a href=x>Another story of the day</a>" * 2
    tags = "<p>" + "<a href=t>tag</a>, " * 3
    assert main_text(f"<article><p>{LONG}<ul>{links}</ul>{tags}</article>") == PLAIN


def test_only_whole_names_mark_asides():
    for name in ("share-price", "related-work", "search-results", "form-and-function", "adsorption", "comments-open"):
        assert main_text(f"<article><p>{LONG}<div class='{name}'><p>Part of it.</div></article>") == f"{PLAIN}\nPart of it."
    for name in ("share", "ad-slot-3", "cookie_notice", "x related-posts", "social-icons", "comment-list"):
        assert main_text(f"<article><p>{LONG}<div class='{name}'><p>Aside.</div></article>") == PLAIN


def test_other_languages_are_judged_by_length():
    text = "Rada miasta przyjęła wczoraj budżet na przyszły rok, choć część radnych głosowała przeciw podwyżkom."
    menu = "<ul>" + "<li><a href=x>Strona główna i wiadomości z miasta oraz okolicy</a>" * 3 + "</ul>"
    assert main_text(f"<body>{menu}<div><h1>Budżet</h1><p>{text}</p></div>") == f"Budżet\n{text}"


def test_reading_time_grows_with_the_page():
    started = time.perf_counter()
    for page in ("<a " * 350_000, "<a href=\"" * 100_001, "<div>" * 20_000 + "</p>" * 20_000, "<p>x</b></i>" * 50_000):
        main_text(page)
    assert time.perf_counter() - started < 5
    assert main_text(f"<article><p class=\"a\"\">{LONG}</p></article>") == PLAIN


def test_odd_pages(spark):
    assert [main_text(p) for p in (None, "", "<p>", "<<>", "<script>x", "<!-- open", "plain")] == [""] * 7
    assert main_text("<article>" + "<div>" * 5000 + "deep") == "deep"
    pages = table(spark, [(1, "u", None, "old"), (1, "u", f"<p>{LONG}", "old")],
                                  "page_id long, url string, html string, text string")
    rows = with_main_text(pages).collect()
    assert [tuple(r) for r in rows] == [(1, "u", ""), (1, "u", PLAIN)]
    assert with_main_text(pages.limit(0)).count() == 0
