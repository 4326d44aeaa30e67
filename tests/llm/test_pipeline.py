import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from slopewise.llm.bpe import load_default_tokenizer
from tests.llm.made_up import generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, sample_dir, write_tables):
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    words_by_language = {
        doc["lang"]: doc["text"].split() for doc in sample if doc["n_chars"] > 9_000
    }

    def make_line(language: str, suffix: int) -> str:
        return " ".join(f"{word}{suffix}" for word in words_by_language[language][:40])

    clean_docs = {
        n: (f"{make_line('en', n)}\n{make_line('en', n + 50)}", "en") for n in range(5)
    }
    clean_docs |= {n: (make_line("de", n), "de") for n in range(5, 10)}
    dirty_docs = {
        10: ("12 + 34", "en"),
        11: (clean_docs[0][0], "en"),
        12: (f"{make_line('en', 1)}\n{make_line('en', 12)}", None),
        13: (clean_docs[2][0].replace("\n", " ") + " more", "en"),
        14: (f"{make_line('de', 14)} {make_line('de', 99)}", "de"),
    }
    data_dir = write_tables(
        documents=[
            {"doc_id": n, "text": t, "lang": lang}
            for n, (t, lang) in (clean_docs | dirty_docs).items()
        ],
        benchmark=[{"item_id": 0, "text": make_line("de", 99)}],
    )
    decode = load_default_tokenizer().decode
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    actual = {
        row.doc_id: (decode(np.array(row.token_ids)), row.lang) for row in encoded
    }
    assert actual == clean_docs | {12: (make_line("en", 12), "en")}
    assert all(row.decodes_exactly for row in encoded)


def test_drops_contaminated_document_after_line_dedup_removes_middle_line(
    spark, write_tables
):
    # The benchmark items in this test are synthetic.
    outer_line_lengths = [(13, 6), (11, 11), (9, 2), (6, 5), (4, 4)]
    items = [
        f"{generate_text(10 + n, first_len)}\n{generate_text(20 + n, 30)}\n{generate_text(30 + n, last_len)}"
        for n, (first_len, last_len) in enumerate(outer_line_lengths)
    ]
    injected_texts = enumerate([*items, *items, "clean"])
    texts = {
        n: f"{generate_text(100 + n, 40)} {item} {generate_text(200 + n, 40)}"
        for n, item in injected_texts
    }
    data_dir = write_tables(
        documents=[
            {"doc_id": n, "text": text, "lang": "en"} for n, text in texts.items()
        ],
        benchmark=[{"item_id": n, "text": item} for n, item in enumerate(items)],
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == [10]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("decontamination", [None, None, 1, 2, 3, 3, 4]),
        ("bpe_encoding", [None, None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows(spark, frame, sample_dir, name, kept_ids):
    rows = [(None,) * 5, (None, "no id", "en", None, 5), (1, None, "en", "a", 0)]
    rows += [(2, "", None, "a", 0), *[(3, "twice", "en", "a", 5)] * 2]
    rows += [(4, generate_text(0, 100_000), None, "a", None)]
    docs_df = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, rows), "kept", "rejected", "contaminated", "token_ids"
    )
    result_df = dict(STAGES)[name](spark, docs_df, sample_dir)
    assert [row.doc_id for row in result_df.sort("doc_id").collect()] == kept_ids
    assert (
        name == STAGES[-1][0]
        or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    )


def test_empty_inputs_return_no_rows(spark, write_tables):
    assert (
        corpus_pipeline.run(spark, write_tables(documents=[], benchmark=[])).collect()
        == []
    )
