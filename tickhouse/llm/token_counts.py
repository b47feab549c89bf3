"""Token counts of documents in flat token files that have no index.

Files hold token ids only, with an end-of-document id after each document.
They are read in blocks, each searched for that id at once. A document may
start blocks before it ends: a prefix scan over the blocks' short summaries
tells every block where its first document began and how many came before."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickhouse.session import materialize

BLOCK_TOKENS = 4 << 20


def file_at(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, in Spark's short form too."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _find_ends(separator: int, dtype: str, block: int):
    def run(batches):
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = file_at(path)
                width = np.dtype(dtype).itemsize
                with system.open_input_file(name) as file:
                    file.seek(start * width)
                    tokens = np.frombuffer(file.read(min(block, length - start) * width), dtype=dtype)
                ends = np.flatnonzero(tokens == separator) + start
                if start + len(tokens) == length and (not len(ends) or ends[-1] != length - 1):
                    ends = np.append(ends, length)  # the last document lacks its end marker
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start]), pa.array(
                    [ends.astype(np.int64)], pa.list_(pa.int64()))], ["path", "start", "ends"])
    return run


def count_document_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "uint16",
                          block: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, position, n_tokens)`` for each document in the files of a folder.

    ``position`` counts a file's documents from 0; ``n_tokens`` leaves out the
    separator. Two separators in a row enclose an empty document. Tokens after
    the last separator are a document too. Empty files have none. Bytes after
    the last whole token are ignored."""
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("length"))
    blocks = (files.where("length > 0")
              .select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block))).alias("start"))
              .repartition("path", "start"))
    found = materialize(blocks.mapInArrow(_find_ends(separator, dtype, block),
                                          "path string, start long, ends array<long>"), "document-ends")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "start", F.size("ends").alias("n"), F.element_at(
        F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    carried = summary.select("path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                             F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    return (found.join(carried, ["path", "start"])
            .select("path", "documents", F.posexplode(F.arrays_zip(
                F.col("ends").alias("end"),
                F.concat(F.array("previous"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))).alias("previous"))))
            .where("col.end is not null")
            .select("path", (F.col("documents") + F.col("pos")).alias("position"),
                    (F.col("col.end") - F.col("col.previous") - 1).alias("n_tokens")))
