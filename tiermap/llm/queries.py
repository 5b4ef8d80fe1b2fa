"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermap.llm import (
    bpe,
    decontamination,
    language,
    lines,
    pii,
    quality,
    sharding,
    simhash,
    urls,
    warc,
)
from tiermap.llm.tables import read_corpus_table, read_repartitioned_documents
from tiermap.sources.scratch import create_scratch_folder, materialize_scratch_table

TOKENIZER_FILE = "word_bpe_49k.json"

SHARDS = 16

URL_RULES = (
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    tokenizer = bpe.Tokenizer(bpe.resolve_tokenizer_path(TOKENIZER_FILE))
    return bpe.round_trip(
        read_repartitioned_documents(spark, data_dir), tokenizer
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_repartitioned_documents(spark, data_dir)
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and the SHA-256 digest of the remaining text."""
    return lines.deduplicate_lines(
        read_repartitioned_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages. `leaks` lists the matches as item:start:end:edits."""
    docs = read_repartitioned_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    formatted_leaks = "transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end, leak.edits))"
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        f"array_join({formatted_leaks}, ',') AS leaks",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter decision, quality score and failed rules."""
    scored_df = quality.score_quality(
        read_repartitioned_documents(spark, data_dir), carry=["doc_id"]
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_exprs = [
        "array_join(objections, ',') AS objections",
        "n_insults > 0 AS abusive",
    ]
    return scored_df.selectExpr(
        "doc_id", *count_cols, "base_failed", "kept", "quality", *reason_exprs
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% `held_out` split."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_repartitioned_documents(spark, data_dir).withColumn(
        "held_out", is_held_out
    )
    predictions_df = language.identify_language(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "family")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a byte-balanced shard and a position (`slot`) in it, spreading duplicates across shards."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = docs.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.expr("crc32(nvl(text, '')) AS text_crc32"),
    )
    numbered_df = sharding.number_duplicates(
        materialize_scratch_table(sizes_df, "sizes"), ["doc_id", "text_crc32"], "copy"
    )
    records_df = materialize_scratch_table(numbered_df, "records")
    key_cols = ["doc_id", "text_crc32", "copy"]

    store = sharding.SlotMapStore(spark, create_scratch_folder(spark, "slot-map"))
    slot_map = sharding.rebalance(records_df, store, SHARDS, key_cols, F.col("size"))
    sharded_df = sharding.assign_shard_positions(
        sharding.assign_shards(records_df, slot_map, key_cols),
        slot_map,
        key_cols,
        "slot",
    )
    layout_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return sharded_df.selectExpr(
        *sizes_df.columns,
        *layout_exprs,
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC and return each payload's size and digest, plus the original page for revisits."""
    archive_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records_df = warc.read_archive(spark, archive_dir).withColumns(payload_cols)
    metadata_df = materialize_scratch_table(
        records_df.select(
            "record_id", "record_type", "page_id", "refers_to", *payload_cols
        ),
        "records",
    )
    resolved_df = warc.resolve_revisits(metadata_df, list(payload_cols))
    return resolved_df.selectExpr(
        "page_id", *payload_cols, "record_type", "original_page_id AS refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`, with per-kind counts and a SHA-256 digest of its strict-pattern matches."""
    docs = read_repartitioned_documents(spark, data_dir)
    pii_df = pii.find_pii(docs, pii.fit_pii_model(docs)).withColumn(
        "base", F.expr("filter(pii, span -> span.base)")
    )
    count_cols = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    digest = F.sha2(pii.format_spans(F.col("base")), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *count_cols, digest, pii.format_spans(F.col("pii")).alias("spans")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the host's junk and spam reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified_df = urls.classify_urls(pages, urls.label_pages(pages), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )
