"""End-to-end tests that the pipeline applies every stage's filtering and retains clean documents."""

import corpus_pipeline
from adtally.llm.tables import load_corpus_table
from adtally.session import materialize_as_parquet
from tests.llm.support import generate_text, with_conflicting_columns, write_tables


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: generate_text(n, 80) for n in range(120)} | {
        120: generate_text(120, 30_000),
        121: None,
    }
    question = generate_text(-1000, 20)
    # "grobwix" is a synthetic insult.
    toxic = {n: f"{generate_text(n, 80)} grobwix grobwix" for n in range(200, 240)}
    duplicates = {300: clean[1], 301: clean[2].upper(), 302: ""}
    contaminated = {400: f"{generate_text(400, 80)} {question}"}
    texts = (
        clean
        | {n: f"{clean[n]}\nAll rights reserved" for n in range(10)}
        | toxic
        | duplicates
        | contaminated
    )
    rows = [(n, text, None, None, None) for n, text in texts.items()]
    labels = [(n, None, int(n in toxic)) for n in texts]
    data_dir = write_tables(
        tmp_path, documents=rows + rows[-2:], labels=labels, benchmark=[(1, question)]
    )

    docs_df, removed_ids = load_corpus_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize_as_parquet(
            stage(
                spark,
                with_conflicting_columns(docs_df, "predicted", "contaminated"),
                data_dir,
            ),
            name,
        )
        removed_ids.append(input_ids - {row.doc_id for row in docs_df.collect()})
    assert removed_ids == [set(toxic), set(), set(duplicates), set(contaminated), set()]
    result_rows = docs_df.collect()
    assert {row.doc_id: row.text for row in result_rows} == clean
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.token_ids)
        for row in result_rows
    )
    assert all(row.n_chars == len(row.text) for row in result_rows if row.text)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
