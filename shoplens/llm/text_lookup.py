"""What is made of the texts of chosen documents, without shuffling the texts of others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import free_worker

#: Size of the table of bits that tells a scan which rows are wanted; the same for any input.
FILTER_BITS = 27
TEXTS_AT_ONCE = 500


def from_texts(documents: DataFrame, nodes: DataFrame, build: Callable[[pa.Array], list[pa.Array]], columns: str) -> DataFrame:
    """``node`` and ``columns`` for each of ``nodes`` (node, row, mark), made of the text it names.

    ``row`` is a document's hash and ``mark`` what ``build`` gives for its text, before
    the arrays for ``columns``. A few unwanted texts may pass the table of bits; the
    join removes them. Only what is made of the texts is shuffled.
    """
    cell = f"shiftrightunsigned(row, {64 - FILTER_BITS})"
    words = nodes.groupBy(F.expr(f"shiftrightunsigned({cell}, 6)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int({cell} & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    wanted = documents.sparkSession.sparkContext.broadcast(table)
    names = [column.split()[0] for column in columns.split(", ")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            cells = (batch.column("row").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            batch = batch.filter(pa.array((wanted.value[cells >> 6] >> (cells & 63)) & 1 == 1))
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column("row"), *build(part.column("text"))], ["row", "mark", *names])

    made = documents.select("row", "text").mapInArrow(extract, f"row long, mark binary, {columns}")
    return made.dropDuplicates(["row", "mark"]).join(nodes.select("node", "row", "mark"), ["row", "mark"]).select("node", *names)
