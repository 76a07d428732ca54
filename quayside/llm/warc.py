"""Conversion of legacy ARC web archives into WARC files, and a WARC reader.

An ARC file opens with a version block that names the fields of its record
headers; each record states its own length. The converter follows those lengths,
then gives every record what WARC asks for and ARC lacks: an identifier, a type,
an ISO timestamp and digests. Of records with the same payload one keeps it and
the others become revisits that point to it.

Archives are written with Spark's text writer, one record per row, since a WARC
record ends with a fixed separator, and read back file by file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
# A reader holds one archive file in memory, so files stay short.
RECORDS_PER_FILE = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_COLUMNS = ("uri string, ip string, date string, content_type string, "
               "http_head binary, payload binary, truncated boolean")


def arc_entries(content: bytes) -> Iterator[tuple]:
    """Records of one ARC file as tuples of ARC_COLUMNS, version blocks left out.

    A line that is no record header, as after damage, is skipped. A record that
    ends before its stated length is marked as truncated.
    """
    fields = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    at = 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        values = content[at:end].split(b" ")
        version_block = values[0].startswith(b"filedesc://")
        if not values[-1].isdigit() or not (version_block or len(values) == len(fields)):
            at = end + 1
            continue
        start = end + 1
        stop = start + int(values[-1])
        block = content[start:stop]
        at = stop + 1
        if version_block:
            lines = block.split(b"\n")
            if len(lines) > 1 and lines[1].endswith(b"Archive-length"):
                fields = lines[1].decode("ascii", "replace").split(" ")
            continue
        named = dict(zip(fields, (value.decode("utf-8", "replace") for value in values)))
        head, blank, payload = (block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/")
                                else (b"", b"", block))
        yield (named["URL"], named["IP-address"], named["Archive-date"], named["Content-type"],
               head + blank, payload, stop > len(content))


def arc_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row (ARC_COLUMNS) per record of the ARC files in a binary column.

    ``files`` has the form of Spark's ``binaryFile`` source. Null or empty files
    hold no records.
    """
    names = [column.split(" ")[0] for column in ARC_COLUMNS.split(", ")]

    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for held in part.iloc[:, 0]:
                if held:
                    yield pd.DataFrame(list(arc_entries(bytes(held))), columns=names)

    return files.select(content).mapInPandas(parse, ARC_COLUMNS)


def warc_fields(records: DataFrame) -> DataFrame:
    """ARC records with the identifier, date, type and digest a WARC record needs.

    The identifier follows from address, date and payload, so a repeated run
    gives the same one. What is no HTTP response becomes a ``resource``.
    """
    digest = F.sha1("payload")
    name = F.md5(F.concat_ws(" ", "uri", "date", digest))
    uuid = F.concat_ws("-", *(F.substring(name, start, length) for start, length in
                              ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    when = F.rpad(F.regexp_extract("date", r"^\d{4,14}", 0), 14, "0")
    iso = F.regexp_replace(when, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    return records.withColumns({
        "record_id": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")), "warc_date": iso,
        "payload_digest": digest, "payload_bytes": F.octet_length("payload").cast("long"),
        "record_type": F.when(F.octet_length("http_head") > 0, "response").otherwise("resource")})


def repeated_payloads(records: DataFrame, order: str, least_bytes: int) -> DataFrame:
    """(kept_digest, kept_order, kept_id, kept_uri) of payloads that several responses share.

    The record with the largest ``order`` keeps the payload. Groups are counted
    before they are shuffled, and only digests travel, never payloads.
    """
    return (records.where((F.col("record_type") == "response")
                          & (F.col("payload_bytes") >= least_bytes))
            .groupBy(F.col("payload_digest").alias("kept_digest"))
            .agg(F.count("*").alias("copies"),
                 F.max(F.struct(F.col(order).alias("kept_order"),
                                F.col("record_id").alias("kept_id"),
                                F.col("uri").alias("kept_uri"))).alias("kept"))
            .where("copies > 1").select("kept_digest", "kept.*"))


def as_revisits(records: DataFrame, repeated: DataFrame, order: str) -> DataFrame:
    """Turn every repeat of a kept payload into a revisit of the record that keeps it."""
    again = F.col("kept_id").isNotNull() & (F.col(order) < F.col("kept_order"))
    return (records.join(repeated, (F.col("payload_digest") == F.col("kept_digest"))
                         & (F.col("record_type") == "response"), "left")
            .withColumns({"record_type": F.when(again, "revisit").otherwise(F.col("record_type")),
                          "refers_to": F.when(again, F.col("kept_id")),
                          "refers_to_uri": F.when(again, F.col("kept_uri"))})
            .drop("kept_digest", "kept_order", "kept_id", "kept_uri"))


def warc_text(records: DataFrame) -> DataFrame:
    """One column with the bytes of each WARC record, without the final separator."""
    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    revisit = F.col("record_type") == "revisit"
    block = F.concat(F.col("http_head").cast("string"),
                     F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    http = F.col("record_type").isin("response", "revisit")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("warc_date")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("truncated"), "WARC-Truncated: length"),
        F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        line("Content-Type", F.when(http, "application/http;msgtype=response")
             .otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")))
    return records.select(F.concat(head, F.lit("\r\n\r\n"), block).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC files of at most RECORDS_PER_FILE records each below ``path``."""
    (warc_text(records).write.option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def warc_entries(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of one WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in
                  (line.partition(": ") for line in lines)}
        start = end + 4
        stop = start + int(fields["content-length"])
        yield fields, content[start:stop]
        at = stop + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files: type, ids, address, stated digest, HTTP head and payload."""
    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for content in part["content"]:
                rows = []
                for fields, block in warc_entries(bytes(content)):
                    head, blank, payload = (
                        block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/")
                        else (b"", b"", block))
                    rows.append((fields["warc-type"], fields["warc-record-id"],
                                 fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                                 fields.get("warc-refers-to-target-uri"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 (head + blank).decode("latin-1"), payload))
                yield pd.DataFrame(rows, columns=[
                    "record_type", "record_id", "uri", "refers_to", "refers_to_uri",
                    "stated_digest", "http_head", "payload"])

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content").mapInPandas(parse, "record_type string, record_id string, uri string,"
                                           " refers_to string, refers_to_uri string,"
                                           " stated_digest string, http_head string, payload binary"))


def convert_arc(files: DataFrame, order: Column, least_bytes: int, work: str) -> DataFrame:
    """Convert ARC files into WARC files below ``work`` and read those back.

    ``order`` ranks the records of one payload, from the columns of
    ``arc_records``; the largest keeps the payload. The list of repeated payloads
    is written first, so that its true size decides how it is joined.
    """
    spark = files.sparkSession
    records = warc_fields(arc_records(files)).withColumn("order_", order)
    repeated_payloads(records, "order_", least_bytes).write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    write_warc(as_revisits(records, repeated, "order_"), f"{work}/warc")
    return read_warc(spark, f"{work}/warc")


def archive_report(archived: DataFrame, record_key: str) -> DataFrame:
    """Size, digest and type of every archived payload, and what a revisit refers to.

    ``record_key`` is a pattern whose first group finds a record's number in its
    address. A revisit's size and digest are those its headers state; a response's
    are taken from the payload itself.
    """
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract("http_head", r"(?i)\r\nContent-Length: *(\d+)", 1)
    key = F.regexp_extract("uri", record_key, 1).cast("long")
    refers = F.when(revisit, F.regexp_extract("refers_to_uri", record_key, 1).cast("long"))
    return archived.select(
        key.alias("page_id"),
        F.when(revisit, stated.try_cast("long")).otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha1("payload"))
        .alias("payload_digest"), "record_type", refers.alias("refers_to"))
