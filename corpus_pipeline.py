"""Five-stage pipeline that cleans and tokenizes raw documents.

Each stage consumes the output of the previous one. ``run`` writes every stage to shared storage as
Parquet and reads it back, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty
input, and passes extra columns through unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarpline.llm import bpe, decontamination, language, near_duplicates, pii
from scarpline.sources.folders import (
    list_committed_folders,
    get_latest_folder,
    next_version_folder,
    new_scratch_path,
)

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the corpus languages.

    This also drops null and empty texts. The language model is trained on rows with a ``lang``
    label; if there are none, only texts without letters are dropped. Nulls in other columns have
    no effect, and duplicate rows are either all kept or all dropped.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        language.identify_languages(
            docs.select(F.struct("*").alias("doc")), model, "doc.text"
        )
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    At most one copy of a duplicate row is kept. Rows with a null id or a null or blank text are
    always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited.

    Null and empty texts are kept. Nulls in other columns have no effect, and duplicate rows are
    either all kept or all dropped.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    nested_df = docs.select(F.struct("*").alias("doc"))
    flagged_df = decontamination.mark_leaks(
        nested_df, benchmark_df, text_column="doc.text"
    )
    return flagged_df.filter(F.size("leaks") == 0).select("doc.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``.

    All rows are kept, including duplicates. Rows without PII, such as those with a null or empty
    text, are unchanged.
    """
    model = pii.fit_span_model(pii.generate_synthetic_examples(spark))
    spans_df = pii.detect_pii(
        docs.select(F.struct("*").alias("doc")), model, "doc.text"
    )
    redacted_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.size("spans") > 0, redacted_length).otherwise(
        F.col("doc.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return spans_df.withColumn(
        "text", pii.redact_spans(F.col("doc.text"), F.col("spans"))
    ).select(
        *(
            updated_cols.get(name, F.col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and the SHA-256 of the decoded text.

    All rows are kept, including duplicates, and a null or empty text has no tokens. Existing
    ``token_ids``, ``n_tokens`` and ``decoded_sha256`` columns are overwritten, and an existing
    ``decoded`` column is dropped.
    """
    return (
        bpe.encode_texts(docs, bpe.Vocabulary(), decode=True)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``out_dir/<stage name>``.

    A rerun resumes after the last completed stage, so new input requires a new output directory.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_committed = True
    for name, stage in STAGES:
        table_path = f"{out_dir}/{name}"
        is_committed = is_committed and bool(list_committed_folders(spark, table_path))
        if not is_committed:
            stage(spark, docs, sf_dir).write.parquet(
                next_version_folder(spark, table_path)
            )
        docs = spark.read.parquet(get_latest_folder(spark, table_path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder for the result of each stage")
    arguments = parser.parse_args()
    builder = SparkSession.builder.appName("corpus_pipeline").config(
        "spark.ui.enabled", "false"
    )
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    run(builder.getOrCreate(), arguments.data, arguments.out)
