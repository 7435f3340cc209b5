import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scarpline.sources.folders import get_latest_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "doc",
    "score",
    "lang_pred",
    "component_id",
    "leaks",
    "spans",
    "meta.url",
    "a`b",
)


def test_each_stage_processes_previous_stage_output(spark, table, tiny_dir, tmp_path):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    item = pq.read_table(f"{tiny_dir}/benchmark.parquet")["text"][0].as_py()
    words = max(
        (row[1] for row in rows if row[2] == "en"),
        key=lambda text: len(set(text.split())),
    )
    words = [word for word in reversed(words.split()) if word.isalpha()]
    clean_text, leak_prefix, pii_prefix = (
        " ".join(words[start::3]) for start in range(3)
    )
    # The email address is synthetic.
    injected = [
        clean_text,
        clean_text,
        clean_text + " the end",
        f"{leak_prefix} {item}",
        f"{pii_prefix} kim@mail.example",
    ]
    injected += [None, "", "12345 !!!", " ".join(words[::2]) * 60]
    rows += [(1000 + n, text, None, None, None) for n, text in enumerate(injected)]
    rows += [
        rows[-len(injected)],
        (None, "the other thing is on the hand", "en", "web", 30),
    ]
    schema = DOCUMENT_SCHEMA + "".join(
        f", `{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    documents_df = table([row + CONFLICTING_COLUMNS for row in rows], schema)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{tiny_dir}/benchmark.parquet")

    tokenized_rows = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    stage_outputs = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(
            get_latest_folder(spark, f"{tmp_path}/out/{name}")
        )
        assert stage_df.dtypes == documents_df.dtypes
        stage_outputs.append(stage_df.collect())
        assert {row[5:] for row in stage_outputs[-1]} == {CONFLICTING_COLUMNS}
    retained_indices = [
        sorted((row.doc_id or 0) - 1000 for row in output) for output in stage_outputs
    ]
    retained_indices = [
        [index for index in indices if index >= 0] for indices in retained_indices
    ]
    assert retained_indices == [
        [0, 0, 1, 2, 3, 4, 8],
        [0, 3, 4, 8],
        [0, 4, 8],
        [0, 4, 8],
    ]
    final_docs = {row.doc_id: row for row in stage_outputs[-1]}
    assert (final_docs[1004].text, final_docs[1004].n_chars) == (
        f"{pii_prefix} [EMAIL]",
        len(pii_prefix) + 8,
    )
    assert (
        final_docs[1000].text == clean_text
        and None in final_docs
        and len(final_docs) > 150
    )
    assert {row.doc_id for row in tokenized_rows} == set(final_docs)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized_rows)
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in tokenized_rows
    } == {CONFLICTING_COLUMNS}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tiny_dir, out_dir, monkeypatch
):
    input_counts = []

    def flaky_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 3:
            raise InterruptedError
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, flaky_stage) for name in "abcd"]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, out_dir)
    assert corpus_pipeline.run(spark, tiny_dir, out_dir).count() == 196
    assert input_counts == [200, 199, 198, 198, 197]


def test_tokenize_overwrites_conflicting_columns(spark, table, tiny_dir):
    output_columns = ["token_ids", "n_tokens", "decoded", "decoded_sha256"]
    schema = "text string" + "".join(f", {name} string" for name in output_columns)
    (row,) = corpus_pipeline.tokenize(
        spark, table([("a b", *output_columns)], schema), tiny_dir
    ).collect()
    assert (len(row), len(row.token_ids), row.n_tokens, len(row.decoded_sha256)) == (
        3,
        2,
        2,
        64,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_tables_and_null_rows(spark, table, tiny_dir, name, stage):
    assert stage(spark, table([], DOCUMENT_SCHEMA), tiny_dir).collect() == []
    output_rows = stage(
        spark, table([(None,) * 5, (1, "", "", "", 0)], DOCUMENT_SCHEMA), tiny_dir
    ).collect()
    assert len(output_rows) == (0 if name == "language_id" else 2)
