"""Token ids of a corpus in compressed files, in ascending document order.

A folder holds two tables. `codebook` has the code length of each token id, from which the canonical
code follows. `segments` has self-contained runs of whole documents:

    first         global position of the run's first token
    docs, sizes   ids and token counts of its documents (int64, uint32)
    offsets       bit offset of every block of 256 tokens (int64), for direct access
    bits          the Huffman-coded token ids

Any segment, and any block inside it, decodes without the others.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stepflow.llm import huffman
from stepflow.llm.scratch import discard, stored
from stepflow.llm.tokens import END_ID, encoder

SEGMENT_TOKENS = 500_000

_RUNS = "part int, segment int, tokens long, docs binary, sizes binary, ids binary"
_SEGMENTS = "first long, docs binary, sizes binary, offsets binary, bits binary"


def _tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Runs of whole documents in id order; part and segment number them in that order."""

    def runs(batches):
        from pyspark import TaskContext

        encode, end = encoder(tokenizer).encode, END_ID.to_bytes(4, "little")
        part, segment, ids, docs, sizes, total = TaskContext.get().partitionId(), 0, [], [], [], 0

        def row():
            narrow = np.frombuffer(b"".join(ids), "<u4")
            narrow = narrow.astype("<u2") if not len(narrow) or narrow.max() < 1 << 16 else narrow
            values = [[part], [segment], [total], [np.array(docs, "<i8").tobytes()], [np.array(sizes, "<u4").tobytes()], [narrow.tobytes()]]
            return pa.record_batch([pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["part", "segment", "tokens", "docs", "sizes", "ids"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(encode(text.as_py()) + end)
                docs.append(doc)
                sizes.append(len(ids[-1]) // 4)
                total += sizes[-1]
                if total >= SEGMENT_TOKENS:
                    yield row()
                    segment, ids, docs, sizes, total = segment + 1, [], [], [], 0
        if docs:
            yield row()

    return docs.mapInArrow(runs, _RUNS)


def _ids(row_ids: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(row_ids, "<u2" if len(row_ids) == 2 * tokens else "<u4")


def _counts(batches):
    total = np.zeros(1, np.int64)
    for batch in batches:
        for ids, tokens in zip(batch.column("ids").to_pylist(), batch.column("tokens").to_pylist()):
            more = np.bincount(_ids(ids, tokens))
            total = np.pad(total, (0, max(0, len(more) - len(total))))
            total[: len(more)] += more
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts, append the end id to each, and write them to a new folder by ascending id.

    Rows with a NULL id are left out, since readers find documents by id. A NULL text is empty. Rows
    that repeat an id are all written, next to each other. An empty table gives empty files.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(_tokenized(rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"), tokenizer), "tokens")

    found = runs.select("ids", "tokens").mapInArrow(_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    lengths = huffman.code_lengths(counts)
    codes = huffman.canonical_codes(lengths)

    def coded(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bits, offsets = huffman.encode(_ids(row["ids"], row["tokens"]), lengths, codes)
                values = (row["first"], row["docs"], row["sizes"], offsets.astype("<i8").tobytes(), bits)
                yield pa.record_batch([pa.array([v], t) for v, t in zip(values, (pa.int64(), *[pa.binary()] * 4))], ["first", "docs", "sizes", "offsets", "bits"])

    whole = runs.groupBy("part").agg(F.sum("tokens").alias("all"))
    whole = whole.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    inside = F.sum("tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("tokens")
    firsts = runs.select("part", "segment", "tokens", inside.alias("inside")).join(whole, "part").select("part", "segment", (F.col("inside") + F.col("before")).alias("first"))
    runs.join(F.broadcast(firsts), ["part", "segment"]).mapInArrow(coded, _SEGMENTS).write.option("compression", "none").parquet(f"{folder}/segments")
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{folder}/codebook")
    discard(runs)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files: doc_id, start (tokens of all documents before it), n_tokens, ids (uint32 bytes), ids_crc32."""
    lengths = np.frombuffer(spark.read.schema("lengths binary").parquet(f"{folder}/codebook").first()[0], np.uint8)

    def decoded(batches):
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                ids = huffman.decode(row["bits"], np.frombuffer(row["offsets"], "<i8"), int(ends[-1]), table).astype("<u4")
                parts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                columns = [np.frombuffer(row["docs"], "<i8"), ends - sizes + row["first"], sizes, parts, [zlib.crc32(p) for p in parts]]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return spark.read.schema(_SEGMENTS).parquet(f"{folder}/segments").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
