"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and tokenization.

    spark-submit corpus_pipeline.py <data folder> <new output folder> [--stages <folder>]

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. See the operator docstrings for how nulls, ties and duplicate rows are handled.
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.llm import bpe, decontamination, lines, quality, simhash
from tiermap.llm.queries import TOKENIZER_FILE
from tiermap.llm.tables import read_corpus_table, read_repartitioned_documents
from tiermap.session import build_session
from tiermap.sources.files import FileSystem, escape_glob
from tiermap.sources.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. Documents are retained even if their text becomes empty."""
    deduped_df = lines.deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `data_dir`."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's packed `token_ids`, token count, and SHA-256 digests of the IDs and decoded text."""
    encoded_df = bpe.round_trip(
        docs, bpe.Tokenizer(bpe.resolve_tokenizer_path(TOKENIZER_FILE))
    )
    digest_exprs = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded_df.selectExpr("doc_id", "n_tokens", *digest_exprs, "token_ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, *, stages_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `data_dir`, checkpointing each stage's output as Parquet.

    Checkpoints last for the lifetime of the application unless `stages_folder` is set. A rerun with the same
    `data_dir` and `stages_folder` resumes after the last completed stage and does not need earlier checkpoints. Each
    attempt writes to a new subdirectory, so partial output is never read. Use a new `stages_folder` if the input
    data changes.
    """
    checkpoint_dir = stages_folder or create_scratch_folder(spark, "pipeline")
    fs = FileSystem(spark, checkpoint_dir)
    marker = f"_finished-{uuid.uuid5(uuid.NAMESPACE_URL, FileSystem(spark, data_dir).qualify(data_dir))}"

    def load_or_run_stage(stage_number: int) -> DataFrame:
        if not stage_number:
            return read_repartitioned_documents(spark, data_dir)
        name, stage = STAGES[stage_number - 1]
        path = next(
            fs.glob(f"{escape_glob(checkpoint_dir)}/{name}/*/{marker}"), ""
        ).removesuffix(f"/{marker}")
        if not path:
            path = f"{checkpoint_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, load_or_run_stage(stage_number - 1), data_dir).write.parquet(
                path
            )
            fs.write_text(f"{path}/{marker}")
        return spark.read.parquet(escape_glob(path))

    return load_or_run_stage(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the tokenized documents, as Parquet"
    )
    parser.add_argument(
        "--stages",
        help="a folder that keeps the stages' results, so that a stopped run can go on",
    )
    args = parser.parse_args()
    run(
        build_session("corpus-pipeline"), args.data, stages_folder=args.stages
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
