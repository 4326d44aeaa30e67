import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slopewise.llm import bpe, jobs
from slopewise.llm.bpe import BytePairTokenizer, decode_tokens, encode_texts
from tests.llm.made_up import (
    DOCS_SCHEMA,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
OURS = bpe.load_default_tokenizer()
LIBRARY = Tokenizer.from_file(str(TOKENIZER_DIR / bpe.TOKENIZER_FILE))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  THEY'LL\t\r\n\n  x \x00\x1c\x85\xa0\u2028 ",
    "a<|endoftext|><|endoftext|> b <|endoftext",
    "日本語 😀👩‍👩‍👧 e\u0301 ½ ١٢٣",
    "new letters: a\u088f's \U000323b0's",
    "a" * 100_001,
    "the theme of these " * 20_000,
]


@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    assert OURS.decode(np.array(ids, int)) == LIBRARY.decode(
        ids, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(frame):
    docs_df = frame(DOCS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    encoded_df = encode_texts(
        add_conflicting_columns(docs_df, "token_ids", "decoded"), OURS
    )
    rows = check_and_drop_conflicting_columns(
        decode_tokens(encoded_df, OURS), "token_ids", "decoded"
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (
            row.token_ids
            == LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_replaces_invalid_utf8_bytes(spark):
    # The text is corrupted on purpose for this test.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        decode_tokens(encode_texts(malformed_df, OURS), OURS).first().decoded
        == "a\ufffdb"
    )


def test_skips_null_and_unknown_ids(frame):
    df = frame("token_ids array<int>", [(None,), ([],), ([64, None, -1, 10**6, 65],)])
    assert [row.decoded for row in decode_tokens(df, OURS).collect()] == ["", "", "ab"]


def test_empty_input_returns_no_rows(frame):
    assert (
        decode_tokens(encode_texts(frame(DOCS_SCHEMA, []), OURS), OURS).collect() == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(TOKENIZER_DIR / "word_bpe_49k.json")
    definition = json.loads((TOKENIZER_DIR / bpe.TOKENIZER_FILE).read_text())
    with pytest.raises(ValueError, match="normalizer"):
        BytePairTokenizer(json.dumps(definition | {"normalizer": {"type": "NFC"}}))


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    expected = set()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = LIBRARY.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = (
            ",".join(map(str, ids)),
            LIBRARY.decode(ids, skip_special_tokens=False),
        )
        expected.add(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert (
        set(map(tuple, jobs.token_round_trip(spark, sample_dir).collect())) == expected
    )
