"""Licences of source files: from notices in them, else from the nearest licence file above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.license_texts import NOTICES, PASSAGE, PASSAGES, TITLES
from courtline.llm.tables import stored
from courtline.operators.common import small_side

#: Wordings that files are compared with, with the licence's SPDX name where there is one.
TEMPLATES = NOTICES + TITLES + PASSAGES
#: Says little on its own, since other licences' texts hold it too; counts only where no other template is similar.
WEAKEST = "Proprietary"
#: Lines that can be licence notices, and names of files that hold a licence for their folder.
NOTICE = r"(?i)licen[sc]e|copyright|rights reserved|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)([-._].*)?$"


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, min_similarity: float = 0.5,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of each of ``files``.

    Every notice line of a file, every standard header, title or short licence in it, wherever it
    stands, and a licence file's whole text too, are compared with the templates by the cosine of
    their word vectors, weighted by how rare each word is in all notices. "All rights reserved"
    counts only where nothing else is similar. A file without a notice that is similar enough takes the licence of
    the nearest folder above it that has a licence file. Returns a row for each row of ``files``:
    its path, ``license``, ``similarity``, and ``declared_in`` (the file's path, or the folder's,
    ending in ``/``); all null where nothing is found. Equal similarities go to the first template.
    Null paths count as empty, null texts have no notice; rows with one path are one file.
    """
    path = F.coalesce(path_col, F.lit(""))
    whole = F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENSE_FILE)
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: x.rlike(NOTICE))
    parts = F.array_union(lines, F.regexp_extract_all(text_col, F.lit(PASSAGE), F.lit(0)))
    notices = F.when(whole, F.array_union(F.array(text_col), parts)).otherwise(parts)
    found = files.where(F.col(text_col).isNotNull() & (whole | F.col(text_col).rlike(NOTICE))).select(
        path.alias("path"), F.posexplode(notices).alias("notice", "text"))
    own = stored(_most_similar(stored(found, "notices"), templates or TEMPLATES, min_similarity), "licenses")
    folders = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE)).groupBy(
        F.regexp_replace("path", r"[^/]*$", "").alias("folder")).agg(F.max("best").alias("best"))
    # Every file looks up the root folder, so a shuffle would gather all of them under one key.
    folders = small_side(stored(folders, "folders"))
    paths = files.select(path.alias("path")).distinct()
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda n: F.concat_ws("/", F.slice(parts, F.lit(1), n), F.when(n > 0, F.lit(""))))
    inherited = paths.join(own, "path", "left_anti").select("path", F.explode(above).alias("folder")).join(
        folders, "folder").groupBy("path").agg(F.max_by(F.struct("best", "folder"), F.length("folder")).alias("from"))
    decided = own.select("path", "best", F.col("path").alias("declared_in")).union(
        inherited.select("path", "from.best", "from.folder"))
    return files.select(F.col(path_col), path.alias("__path")).join(
        decided.withColumnRenamed("path", "__path"), "__path", "left").select(
        path_col, F.col("best.license").alias("license"), F.col("best.similarity").alias("similarity"), "declared_in")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), lambda w: w != "")


def _most_similar(notices: DataFrame, templates: list[tuple[str, str]], min_similarity: float) -> DataFrame:
    """``path`` and ``best`` (name, similarity and what ranks them) of files with a similar notice."""
    spark = notices.sparkSession
    counted = notices.select("path", "notice", F.explode(_words(F.col("text"))).alias("word")).groupBy(
        "path", "notice", "word").agg(F.count("*").alias("times"))
    total = F.broadcast(notices.agg(F.countDistinct("path", "notice").alias("total")))
    rarity = counted.groupBy("word").agg(F.count("*").alias("holders"))
    known = spark.createDataFrame([(name, -i, text) for i, (name, text) in enumerate(templates)],
                                  "license string, place int, text string")
    terms = known.select("license", "place", F.explode(_words(F.col("text"))).alias("word")).groupBy(
        "license", "place", "word").agg(F.count("*").alias("times"))

    def weighted(vectors: DataFrame) -> DataFrame:
        weight = F.col("times") * F.log(1 + F.col("total") / F.coalesce("holders", F.lit(1)))
        return vectors.join(rarity, "word", "left").join(total).withColumn("weight", weight).drop("times", "holders", "total")

    ours, theirs = weighted(counted), weighted(terms)
    lengths = theirs.groupBy("place").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("their_length"))
    theirs = theirs.join(lengths, "place").select(
        "license", "place", "word", (F.col("weight") / F.col("their_length")).alias("share"))
    length = ours.groupBy("path", "notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    similar = ours.join(F.broadcast(theirs), "word").groupBy("path", "notice", "license", "place").agg(
        F.sum(F.col("weight") * F.col("share")).alias("product")).join(length, ["path", "notice"]).withColumn(
        "similarity", F.round(F.col("product") / F.col("length"), 6)).where(F.col("similarity") >= min_similarity)
    return similar.groupBy("path").agg(F.max(F.struct(
        (F.col("license") != WEAKEST).alias("telling"), "similarity", "place", "license")).alias("best"))
