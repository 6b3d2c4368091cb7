"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Stages return the ``documents`` columns and drop
any others; the final stage also adds its own. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.columns import has_words
from filingflow.llm.decontamination import flag_contamination
from filingflow.llm.jaccard import drop_near_duplicates
from filingflow.llm.line_dedup import remove_repeated_lines
from filingflow.llm.mixing import mix_sources
from filingflow.llm.quality import fit_line_model, score_quality
from filingflow.llm.queries import is_held_out
from filingflow.llm.tables import DOCUMENT_COLUMNS, read_corpus
from filingflow.session import build_session
from filingflow.storage.paths import ManagedFolder, SharedPath
from filingflow.storage.scratch import materialize, create_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including null and blank texts.

    The model is trained on the labelled documents in ``sf_dir``. Duplicate rows are either all
    kept or all dropped.
    """
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_line_model(read_corpus(spark, sf_dir, "documents"), labels)
    return (
        score_quality(docs, model)
        .filter(F.col("predicted") == 1)
        .select(*DOCUMENT_COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Null texts, blank texts and duplicate rows pass
    through.
    """
    is_modified = F.col("n_lines_removed") > 0
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_modified | has_words("text"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 over 5-word shingles. Duplicate rows are
    reduced to one. Null and blank texts never match other documents and pass through.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a benchmark 13-gram with at most two tokens changed.

    Null and blank texts pass through. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    flagged = flag_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the input's total token count.

    A null source is treated as a separate source. Null texts and duplicate rows are sampled like
    any other row.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Outputs are written to scratch storage, and each is deleted once the next stage completes.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_work_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), f"{stage_dir}/documents")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, checkpointing each to ``<output>/<stage>`` and skipping completed ones.

    Output is moved to its final path only once fully written, so an interrupted run can be safely
    restarted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = SharedPath(spark, f"{output}/{name}")
        if not checkpoint_path.exists():
            with ManagedFolder(spark, output, "unfinished") as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(str(staging_dir / name))
                (staging_dir / name).move_to(checkpoint_path)
        docs = spark.read.parquet(str(checkpoint_path))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    options = parser.parse_args()
    run_with_checkpoints(build_session(), options.tables, options.output)
