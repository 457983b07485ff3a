"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.boilerplate import drop_boilerplate_lines
from courtline.llm.decontamination import find_benchmark_passages
from courtline.llm.fill_in_middle import fill_in_middle, restored_text
from courtline.llm.language_id import fit_language_model, identify_languages
from courtline.llm.near_duplicates import near_duplicate_groups
from courtline.llm.packing import pack_documents
from courtline.llm.sharding import balanced_shards
from courtline.llm.token_files import read_token_files, write_token_files
from courtline.llm.topk_search import quantized, top_k_inner_products
from courtline.llm.toxicity import fit_toxicity_model, score_toxicity
from courtline.session import read_table, work_dir


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_k_inner_products(vectors, F.col("vec_id") % 100 == 0, 10)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled two thirds of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(_fold(3) != 1))
    return identify_languages(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    docs = read_table(spark, base_dir, "documents")
    keyed = docs.select(F.struct("doc_id", F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))).alias("key"), "text")
    return balanced_shards(keyed, 16, "key").select(
        F.col("key.doc_id"), "size", F.col("key.col2").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the first of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, min_percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.join(labels, "doc_id").where(_fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_for_infilling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as checksums of the result and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(), 256).alias("restored_sha256"))


def documents_from_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place and a checksum of its token ids, read back from the files written for all documents."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
