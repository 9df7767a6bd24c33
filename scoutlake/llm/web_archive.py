"""Content-addressed archive of web pages as WARC records.

Pages often recur byte for byte.  An archive folder holds each payload once, under its SHA-256, in
``payloads``, and the exact header of every record in ``headers``.  Joining the two on the digest gives the
original records back; each payload is verified against its digest when it is read.  A payload's
last record is a ``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.session import work_dir

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_ID = -(1 << 63)
HEX_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers state digests.  Ten hexadecimal digits make eight of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line; null if there is none."""
    value = F.regexp_extract(header, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def _header(date: str) -> Column:
    """WARC and HTTP header of a row with page_id, url, sha1, n_bytes and original (page_id of the
    response, null if that is this record)."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                    line("Content-Length", F.col("n_bytes").cast("string")), F.lit(LINE))
    revisit = F.col("revisits")
    # A line break inside an address would end its header line.
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), F.lit(f"WARC-Date: {date}{LINE}"),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("original"))), F.lit(f"WARC-Profile: {PROFILE}{LINE}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")), F.lit(LINE), http)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Writes one record for each row of ``pages`` (``page_id`` long, ``url`` and ``html`` strings; other columns
    are ignored) to a new archive in ``folder``.

    The payload is the html in UTF-8; null counts as empty.  Of records with equal payloads of at least
    ``least_bytes`` bytes the one with the largest page_id is the response; rows that repeat its page_id are responses
    too.  Smaller payloads are all responses.  Null page_ids are smaller than all others.  ``date`` is the time of all records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page_id = F.col("page_id").cast("long")
    # "original" is the page_id that decides which record is the response.  It is never null, so that
    # Spark keeps rows dealt by it where they are.
    keyed = pages.select(page_id.alias("page_id"), "url", payload.alias("payload"), F.coalesce(page_id, F.lit(LEAST_ID)).alias("original"))
    keyed = keyed.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = keyed.groupBy("digest").agg(F.max("original").alias("original"))
    narrow = keyed.select("page_id", "url", "digest", F.col("original").alias("own"), sha1_base32(F.col("payload")).alias("sha1"),
                          F.octet_length("payload").cast("long").alias("n_bytes"))
    records = narrow.join(originals, "digest").withColumn("revisits", (F.col("own") != F.col("original")) & (F.col("n_bytes") >= least_bytes))
    records.select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{folder}/headers")
    # Joined on both columns, so that a payload that very many pages share isn't sent to one task.
    stored = keyed.select("digest", "original", "payload").join(originals, ["digest", "original"], "left_semi")
    stored.dropDuplicates(["digest", "original"]).select("digest", "payload").write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``header`` (its exact text) and ``payload`` (bytes, also for
    revisits).  Fails if a payload doesn't match its digest."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = payloads.select("digest", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest")))).alias("payload"))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select("page_id", "header", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """Adds ``record``: the bytes of each record of ``read_archive`` as they stand in a WARC file.  A revisit has no payload."""
    payload = F.when(header_field(F.col("header"), "WARC-Type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return records.withColumn("record", F.concat(F.encode("header", "UTF-8"), payload, F.encode(F.lit(LINE * 2), "UTF-8")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives the pages table and reads its records back."""
    folder = work_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    header = F.col("header")
    return read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring(header_field(header, "WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(header_field(header, "WARC-Refers-To"), r"(-?\d+)>", 1).cast("long").alias("refers_to"))
