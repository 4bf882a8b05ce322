import random
import re

import xxhash

from cinewire.llm.simhash_groups import (
    BkTree, drop_near_duplicates, fingerprint, fingerprint_groups, near_duplicate_groups)
from tests.llm.rows import documents, no_documents, table


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    docs = documents(spark)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    for row in rows:
        assert row.fingerprint % 2 ** 64 == prints[row.doc_id] == fingerprint_of(docs, row.doc_id)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[0] == component[1] == component[2] == 0
    assert component[5] == 4


def fingerprint_of(docs, doc_id):
    same = docs.filter(docs.doc_id.eqNullSafe(doc_id)).first()
    return fingerprint((same.text or "").encode())


def test_links_are_found_across_all_bits(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(60)]
    values += [v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in values for _ in range(3)]
    values = sorted(set(values))
    label = {v: v for v in values}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and signed[label[b]] < signed[label[a]]:
                    label[a], changed = label[b], True
    frame = table(spark, [(signed[v],) for v in values], "fingerprint long")
    got = {r.fingerprint: r.group for r in fingerprint_groups(frame).collect()}
    assert got == {signed[v]: signed[label[v]] for v in values}


def test_tree_finds_all_within_radius():
    draw, tree, seen = random.Random(5), BkTree(), []
    for _ in range(400):
        value = draw.getrandbits(12)
        if value not in seen:
            assert sorted(tree.add(value, 2)) == sorted(v for v in seen if (v ^ value).bit_count() <= 2)
            seen.append(value)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and not {1, 2, 5} & set(ids) and ids.count(4) == 1
    assert drop_near_duplicates(no_documents(spark)).count() == near_duplicate_groups(no_documents(spark)).count() == 0
