"""Pages written to and read from packaged web archives.

Each task writes one package of WARC records (see ``zip_archives``). Pages with the same payload are
stored once: the one with the largest id is a ``response`` and the others are ``revisit`` records that
name it. Spark decides this from the payloads' digests; hot payloads are reduced to one row in each
task before the shuffle.

Rules: a null payload is an empty one. Payloads under ``min_bytes`` are always responses. If several
rows share the largest id of a payload, each of them is a response. Pages without an id are written too;
they revisit another page but are never revisited. An empty table gives no packages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import new_file, resolve, shared_folder, stored
from tarmac.llm.zip_archives import Writer, read_records, record_places

#: What a revisit record has in common with the one it names.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records that one reading task fetches at a time, and bytes of records for each task.
RANGES, READ_BYTES = 500, 16 << 20


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = out = uri = None
        written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if writer is None:
                        uri, system, path = new_file(folder, ".wacz")
                        out = pa.PythonFile(system.open_output_stream(path), "w")
                        writer = Writer(_Positions(out))
                    payload = row["payload"] or b""
                    page = "" if row["page"] is None else str(row["page"])
                    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": written,
                               "WARC-Target-URI": quote(row["url"] or "", safe=":/?&=#%"),
                               "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}", "Payload-Length": str(len(payload))}
                    if row["original"] is not None:
                        headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{row['original']}>", "WARC-Profile": SAME_PAYLOAD}
                        payload = b""
                    writer.add(headers, payload)
            if writer is not None:
                writer.close()
                writer = None
                yield pa.record_batch([pa.array([uri])], names=["file"])
        finally:
            if out is not None:
                out.close()

    return run


class _Positions:
    """A stream that only goes forward, for ``zipfile``."""

    def __init__(self, out):
        self._out, self._at = out, 0

    def write(self, data: bytes) -> int:
        self._out.write(data)
        self._at += len(data)
        return len(data)

    def tell(self) -> int:
        return self._at

    def flush(self) -> None:
        self._out.flush()


def write_archives(pages: DataFrame, min_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", folder: str | None = None) -> str:
    """Writes the packages and the table of their names below ``folder`` (default: a new shared
    folder), which is returned."""
    folder = folder or shared_folder(pages.sparkSession, "archives")
    payload = F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    digest = F.when(F.length("payload") >= min_bytes, F.sha1("payload"))
    copies = (rows.select("page", digest.alias("digest")).where(F.col("digest").isNotNull()).groupBy("digest")
              .agg(F.max("page").alias("last"), F.count("*").alias("n")).where(F.col("n") > 1).select("digest", "last"))
    original = F.when(~F.col("page").eqNullSafe(F.col("last")), F.col("last"))
    marked = rows.withColumn("digest", digest).join(copies, "digest", "left").select("page", "url", "payload", original.alias("original"))
    marked.mapInArrow(_write(folder + "/data"), "file string").write.parquet(folder + "/packages")
    return folder


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["file"].to_pylist():
            system, path = resolve(uri)
            with system.open_input_file(path) as f:
                places = record_places(f)
            for k in range(0, len(places), RANGES):
                starts, lengths = zip(*places[k:k + RANGES])
                yield pa.record_batch([pa.array([uri]), pa.array([starts], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64()))],
                                      names=["file", "starts", "lengths"])


def _read(with_payload: bool):
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def measured(headers: dict[str, str], body: bytes) -> tuple[int, str]:
        """Length and digest of the payload; a revisit holds none, so its headers name them."""
        if headers["WARC-Type"] == "revisit":
            return int(headers["Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
        return len(body), hashlib.sha1(body).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = resolve(row["file"])
                with system.open_input_file(path) as f:
                    found = [(page(h["WARC-Record-ID"]), *measured(h, body), h["WARC-Type"], page(h.get("WARC-Refers-To")), body if with_payload else None)
                             for h, body in read_records(f, list(zip(row["starts"], row["lengths"])))]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                yield pa.record_batch(columns[:5 + with_payload], names=names[:5 + with_payload])

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest`` (SHA-1, hexadecimal; both of the
    full payload, taken from the stored bytes of a response), ``record_type, refers_to`` and, with
    ``with_payload``, the stored ``payload``."""
    files = spark.read.schema("file string").parquet(folder + "/packages")
    # Both steps get small rows that stand for large files, so the number of tasks follows the files.
    listed = files.repartition(max(files.count(), 1), "file").mapInArrow(_list_records, "file string, starts array<long>, lengths array<long>")
    ranges = stored(listed, "record-places")
    size = ranges.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    ranges = ranges.repartition(1 + size // READ_BYTES, "file", "starts")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    return ranges.mapInArrow(_read(with_payload), schema)
