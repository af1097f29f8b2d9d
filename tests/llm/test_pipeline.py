import gc

import numpy as np
import pytest

import corpus_pipeline
from claimtrail.llm.batches import map_partitions
from claimtrail.llm.tokenizing import LibraryEncoder
from claimtrail.sources.storage import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string"
PASSAGE = generate_text(1000, 60)


def write_corpus(spark, source_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (key, text, None, "site", len(text or ""), "own", "own") for key, text in texts
    ]
    add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, library_ids):
    clean_texts = {key: generate_text(key, 200) for key in range(10)}
    clean_texts |= {10: f"{clean_texts[1]} more", 11: clean_texts[2]}
    clean_texts |= {
        12: f"{PASSAGE} {generate_text(12, 99)}",
        13: f"{generate_text(13, 99)} {PASSAGE}",
    }
    # Synthetic low-quality documents.
    low_quality_texts = {
        key: generate_text(key, 90).upper().replace(" ", "!! ") for key in range(20, 28)
    }
    with_footer = {key: f"{text}\nw1 w2 w3" for key, text in clean_texts.items()}
    labels = [(key, 1) for key in range(10)] + [(key, 0) for key in range(20, 26)]
    source_dir = write_corpus(
        spark,
        tmp_path,
        [*with_footer.items(), *low_quality_texts.items(), (30, None), (31, "")],
        labels,
    )

    deduplicated = {
        key: text for key, text in clean_texts.items() if key not in (10, 11)
    }
    expected_by_stage = [
        with_footer,
        clean_texts,
        deduplicated,
        {**deduplicated, 13: f"{generate_text(13, 99)} "},
    ]
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, source_dir))
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id: row.text for row in rows} == expected
        )
        assert all(
            (row.n_chars, row.n_words, row.score) == (len(row.text), "own", "own")
            for row in rows
        )
        assert_conflicting_columns_preserved(rows)

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert packed_ids == [
        token_id
        for text in expected_by_stage[-1].values()
        for token_id in [*library_ids(text), 0]
    ]


@pytest.mark.parametrize(
    "texts", [[], [(1, "twice"), (1, "twice"), (None, "no id"), (2, "long " * 50_000)]]
)
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, []))
    assert pieces_df.where("start = 0").count() == len(texts)


def test_packed_row_stores_text_once(spark):
    row = corpus_pipeline._pack_rows(documents(spark, [(1, PASSAGE)])).first()
    assert row.text == PASSAGE and str(row).count(PASSAGE) == 1


def test_workers_release_tokenizer_after_packing(spark):
    def count_encoders(batches):
        return [
            [[sum(type(obj) is LibraryEncoder for obj in gc.get_objects())]]
            for _ in batches
        ]

    assert corpus_pipeline.pack_sequences(
        spark, documents(spark, [(1, PASSAGE)]), ""
    ).collect()
    counts = map_partitions(
        spark.range(64, numPartitions=64), count_encoders, "encoders long"
    ).collect()
    assert {row.encoders for row in counts} == {0}
