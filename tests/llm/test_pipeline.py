"""End-to-end pipeline tests on a synthetic corpus with cases targeting each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from martwright.storage.scratch import OUTPUT_SETTING
from tests.helpers import configured
from tests.llm.corpus import mutate_text, generate_text

# The last three column names collide with operator output columns.
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang"], pa.string()),
        **dict.fromkeys(["n_chars", "score", "n_removed", "row"], pa.int64()),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def generate_high_quality_text(num_words, seed):
    return generate_text(num_words, seed).replace(" ", " the ")


def write_input_tables(folder, texts, labels, items):
    documents = [
        (doc_id, text, None, len(text or ""), 1, 2, 3) for doc_id, text in texts
    ]
    tables = {
        "documents": (documents, DOCUMENT_SCHEMA),
        "labels": (labels, LABEL_SCHEMA),
    }
    for name, (rows, schema) in {
        **tables,
        "benchmark": (items, BENCHMARK_ITEM_SCHEMA),
    }.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    passage = generate_high_quality_text(40, "passage")
    item = generate_high_quality_text(12, "item")
    clean = {n: generate_high_quality_text(60, n) for n in range(40)}
    low_quality = {n: generate_text(60, n).replace(" ", "$$$ ") for n in range(40, 55)}
    duplicates = {60: clean[0], 61: mutate_text(clean[1], 1, 1)}
    repeated_passages = {
        70: f"{generate_high_quality_text(50, 70)}\n{passage}",
        71: f"{passage}\t{generate_high_quality_text(50, 71)}",
        72: passage,
    }
    contaminated = {
        80: f"{generate_high_quality_text(30, 80)} {item} {generate_high_quality_text(30, 81)}"
    }
    edge_cases = [
        (2, clean[2]),
        (None, generate_high_quality_text(60, "no id")),
        (90, None),
        (91, ""),
    ]
    texts = [
        *(clean | low_quality | duplicates | repeated_passages | contaminated).items(),
        *edge_cases,
    ]
    labels = [(n, int(n not in low_quality)) for n in [*range(10, 50), 90, 91]]
    data_dir = write_input_tables(tmp_path, texts, labels, [(1, item)])

    with configured(spark, {OUTPUT_SETTING: str(tmp_path / "out")}):
        packed_rows = corpus_pipeline.run(spark, data_dir).collect()

    remaining_ids = {doc_id for doc_id, _ in texts}
    for (name, _), removed in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, {72}, contaminated]
    ):
        (stage_dir,) = tmp_path.glob(f"out/*/{name}")
        stage_output, remaining_ids = pq.read_table(stage_dir), remaining_ids - set(
            removed
        )
        assert (
            stage_output.schema.equals(DOCUMENT_SCHEMA)
            and set(stage_output["doc_id"].to_pylist()) == remaining_ids
        )
    expected = (
        clean
        | dict(edge_cases)
        | {
            70: f"{generate_high_quality_text(50, 70)}\n",
            71: f"\t{generate_high_quality_text(50, 71)}",
        }
    )
    assert {tuple(row.values()) for row in stage_output.to_pylist()} == {
        (doc_id, text, None, len(text or ""), 1, 2, 3)
        for doc_id, text in expected.items()
    }
    assert (
        len(packed_rows) == len(remaining_ids)
        and {row.doc_id for row in packed_rows} == remaining_ids
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [], [])).collect()
        == []
    )
