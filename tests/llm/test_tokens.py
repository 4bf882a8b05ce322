import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinewire.llm.encoding import encoder
from cinewire.llm.token_files import document_checksums, open_sequences, write_token_files
from cinewire.llm.token_lengths import context_limits, length_histogram
from tests.llm.rows import documents, no_documents

WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("path", [WORD_LEVEL, BYTE_LEVEL])
def test_ids_equal_the_tokenizer(path):
    plain = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("abEtSdz 'éÉßñ,.;!?\"-1\n\t́|<>€"), max_size=30) | st.text(max_size=20))
    def same(text):
        assert encoder(path).encode(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids

    same()
    assert encoder(WORD_LEVEL).by_word and not encoder(BYTE_LEVEL).by_word


def test_files_give_back_every_document(spark, scratch):
    docs, plain = documents(spark), Tokenizer.from_file(WORD_LEVEL)
    files = write_token_files(docs.repartition(5), WORD_LEVEL, scratch + "/tokens", sequence_length=64)
    got = sorted(document_checksums(files).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    ids = [plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in rows]
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    assert [r.start for r in got] == [0, *accumulate(map(len, ids))][:-1]
    assert [r.n_tokens for r in got] == [len(i) for i in ids]
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    for file in files.collect():
        sequences, _ = open_sequences(file.path)
        masks = [sequences.get_batch(i).column("mask").flatten().to_pylist() for i in range(sequences.num_record_batches)]
        assert sum(map(sum, masks)) == file.n_tokens
        assert sequences.schema.field("ids").type.list_size == 64


def test_every_context_limit(spark):
    docs = documents(spark)
    lengths = [len(encoder(WORD_LEVEL).encode((r.text or "").encode())) for r in docs.collect()]
    got = context_limits(length_histogram(docs, WORD_LEVEL)).collect()
    assert {r.max_tokens for r in got} == set(lengths)
    for row in got:
        within = [n for n in lengths if n <= row.max_tokens]
        assert (row.docs_within, row.docs_longer) == (len(within), len(lengths) - len(within))
        assert row.tokens_within == sum(within)
        assert row.tokens_truncated == sum(min(n, row.max_tokens) for n in lengths)


def test_no_rows(spark, scratch):
    assert context_limits(length_histogram(no_documents(spark), WORD_LEVEL)).count() == 0
    assert document_checksums(write_token_files(no_documents(spark), WORD_LEVEL, scratch + "/none")).count() == 0
