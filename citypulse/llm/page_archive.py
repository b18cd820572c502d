"""Web pages as WARC records that store every large payload once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored
from citypulse.llm.warc import read_warc, write_warc
from citypulse.session import new_run_dir

_RECORD = "urn:page:"


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """A WARC record for each row of `pages` (page_id, url, html), in the columns of `warc.SCHEMA`.

    The payload is the html in UTF-8, empty where it is null. Of records with equal payloads of at
    least `least_bytes` bytes, that with the largest page_id is a response and the others revisit
    it; smaller payloads are responses each. Rows without a page_id are responses without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    same = ["payload_sha1", "payload_bytes"]
    first = stored(rows.where(F.col("payload_bytes") >= least_bytes).groupBy(*same)
                   .agg(F.max("page_id").alias("first"), F.count("page_id").alias("n")).where("n > 1").drop("n"),
                   "repeated-payloads")
    rows = rows.join(first, same, "left")
    revisit = F.col("page_id") < F.col("first")
    return rows.select(
        F.concat(F.lit(_RECORD), "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        "payload_sha1", F.when(revisit, F.concat(F.lit(_RECORD), "first")).alias("refers_to"), "payload_bytes",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives `pages` and lists what the archives hold: one row for each record.

    Length and digest are taken from the payloads read back; a revisit has those of the response
    it refers to, as its header states them.
    """
    path = new_run_dir(pages.sparkSession, "page-archive")
    write_warc(page_records(pages), path)
    page = lambda column: F.expr(f"cast(substring({column}, {len(_RECORD) + 1}) as bigint)")
    return read_warc(pages.sparkSession, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_sha1").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
