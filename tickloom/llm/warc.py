"""Write web archives (WARC, ISO 28500) and read them in parallel without an index.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore
split the file into *pieces* at every line starting with the magic string, and compute the offset of the next
record as if each piece were a record. The real records are those reachable from the start of the file.

All I/O uses Spark's built-in text reader and writer, which do not decode the bytes. Archives can
therefore be stored on any Hadoop file system, and output from failed tasks is never committed.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.chains import reachable_offsets
from tickloom.llm.steps import broadcast_if_small, materialize
from tickloom.session import get_task_count
from tickloom.sources import filesystem

# Constants defined by the WARC specification.
_MAGIC = "WARC/1."
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SEPARATOR = f"\n{_MAGIC}"
_CONTENT_KEY_COLUMNS = ["file", "content_hash"]


class CorruptArchiveError(ValueError):
    """Raised when an archive's chain of valid records ends before the end of the file."""


def write_warc(
    pages: DataFrame, output_dir: str, captured_at: str, min_revisit_bytes: int = 1000
) -> None:
    """Write one record per page to ``.warc`` files in a new directory. ``captured_at`` is an ISO 8601 UTC timestamp.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the largest ``page_id`` becomes a response record and the rest become revisit
    records. Rows tied for that id are all responses, and null ids sort lowest. A null id or URL omits the
    corresponding header, and line breaks in URLs are percent-encoded. Identical rows produce identical records.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(get_task_count(spark))).alias(
            "salt"
        ),
    )
    originals = materialize(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", F.md5(_record_identity()).alias("record"))).alias(
                "original"
            ),
            F.collect_set("salt").alias("salts"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("digest", "original", F.explode("salts").alias("salt"))
    )
    records = captures.join(
        broadcast_if_small(originals, 160), ["digest", "salt"], "left"
    )
    records.select(_format_record(captured_at)).write.text(
        output_dir, compression="none", lineSep=_BLANK_LINE
    )
    for name in filesystem.list_matching_names(spark, f"{output_dir}/part-*.txt"):
        filesystem.move(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc",
        )


def _record_identity() -> Column:
    return F.concat_ws(" ", "page_id", "digest", "url")


def _format_record(captured_at: str) -> Column:
    def to_uuid_urn(md5: Column) -> Column:
        return F.regexp_replace(
            md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    original = F.col("original")
    is_revisit = original["page_id"].isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_prefix = F.lit(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(
        http_prefix, F.octet_length("payload").cast("string"), F.lit(_BLANK_LINE)
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": to_uuid_urn(F.md5(_record_identity())),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, to_uuid_urn(original["record"])),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, original["page_id"]),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(f"{_MAGIC}1"), *lines),
        F.lit(_BLANK_LINE),
        http_header,
        body,
    )


def header_field(header: Column | str, name: str) -> Column:
    """Extract a field's value from a WARC or HTTP header, or null if it is missing or empty."""
    return F.nullif(
        F.trim(F.regexp_extract(header, rf"\r\n(?i:{name}):[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the WARC 1.0 or 1.1 files under a path as ``file, record_type, url, header, http_header, payload``.

    ``payload`` is binary and excludes any HTTP header. Uncompressed files are split across tasks, while
    a ``.gz`` file is read by a single task. A corrupt or truncated file raises ``CorruptArchiveError``, or
    yields the records before the corruption if ``strict`` is false. Empty files and directories yield no rows.
    """
    pieces = spark.read.text(path, lineSep=_SEPARATOR).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.xxhash64("value").alias("content_hash"),
        F.col("value").cast("binary").alias("content"),
    )
    candidates = materialize(_find_candidate_records(pieces))
    record_ends = candidates.filter("is_closed").select(
        "file", F.col("end").alias("successor"), F.col("piece").alias("last")
    )
    reachable = candidates.join(reachable_offsets(candidates), ["file", "offset"])
    records = materialize(reachable.join(record_ends, ["file", "successor"]))
    if strict:
        _validate_record_chain(candidates, records)
    return _parse_records(_contents(pieces, candidates, records))


def _header_size(content: Column) -> Column:
    """Return the number of bytes before the first blank line, or the total length if there is none."""
    return F.octet_length(F.substring_index(content.cast("string"), _BLANK_LINE, 1))


def _find_candidate_records(pieces: DataFrame) -> DataFrame:
    """Compute each piece's index, start and end offsets in its file, and the next record offset implied by its header, if any."""
    # If a payload starts with the magic string, the separator has consumed the last byte of the header's blank line.
    header = F.substring_index(F.col("content").cast("string"), _BLANK_LINE[:-1], 1)
    piece_metadata = materialize(
        pieces.select(
            *_CONTENT_KEY_COLUMNS,
            "block",
            F.monotonically_increasing_id().alias("order"),
            (F.octet_length("content") + len(_SEPARATOR)).alias("size"),
            (F.octet_length(header) + _block_size(header) + 2 * len(_BLANK_LINE)).alias(
                "claimed"
            ),
            F.regexp_extract(header, rf"\A({re.escape(_MAGIC)})?[01]\r\n", 0).alias(
                "opening"
            ),
            F.substring("content", -len(_BLANK_LINE), len(_BLANK_LINE))
            .cast("string")
            .alias("closing"),
        )
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = piece_metadata.groupBy("file", "block").agg(
        F.zeroifnull(F.sum(F.sum("size")).over(preceding_window)).alias("bytes_before"),
        F.zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias("pieces_before"),
        F.sum(F.count("*")).over(file_window).alias("pieces"),
    )
    cumulative_window = (
        Window.partitionBy("file", "block")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = piece_metadata.join(block_offsets, ["file", "block"]).withColumns(
        {
            "piece": F.col("pieces_before") + F.count("*").over(cumulative_window),
            "start": F.col("bytes_before")
            + F.sum("size").over(cumulative_window)
            - F.col("size"),
        }
    )

    # Splitting strips the magic string from every piece but the first, and the trailing newline from all but the last.
    is_first = F.col("piece") == 1
    is_last = F.col("piece") == F.col("pieces")
    has_version_line = (F.col("opening") != "") & (
        F.col("opening").startswith(_MAGIC) == is_first
    )
    return with_offsets.select(
        *_CONTENT_KEY_COLUMNS,
        "block",
        "piece",
        F.when(is_first, 0).otherwise(F.col("start") - len(_MAGIC)).alias("offset"),
        (F.col("start") + F.col("size") - len(_MAGIC) - is_last.cast("int")).alias(
            "end"
        ),
        F.when(has_version_line, F.col("start") + F.col("claimed")).alias("successor"),
        F.concat("closing", F.when(is_last, "").otherwise("\n"))
        .endswith(_BLANK_LINE)
        .alias("is_closed"),
    )


def _block_size(header: Column) -> Column:
    return F.regexp_extract(
        header_field(header, "Content-Length"), r"\A\d{1,15}\z", 0
    ).try_cast("long")


def _validate_record_chain(candidates: DataFrame, records: DataFrame) -> None:
    file_sizes = candidates.groupBy("file").agg(F.max("end").alias("size"))
    verified_sizes = records.groupBy("file").agg(F.max("successor").alias("verified"))
    corrupt = (
        file_sizes.join(verified_sizes, "file", "left")
        .fillna(0)
        .filter(F.col("verified") < F.col("size"))
        .first()
    )
    if corrupt:
        raise CorruptArchiveError(
            f"{corrupt.file} has no sound record at byte {corrupt.verified} of {corrupt.size}"
        )


def _contents(
    pieces: DataFrame, candidates: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the bytes of each record, excluding those consumed by the surrounding separators.

    Nearly all pieces are complete records and need no shuffle. The rest are dropped or reassembled.
    They are matched by content hash, since a second scan may split the files differently from the first.
    """
    record_pieces = records.select(
        "file",
        F.col("offset").alias("record"),
        (F.col("piece") == F.col("last")).alias("is_whole"),
        F.explode(F.sequence("piece", "last")).alias("piece"),
    )
    piece_mapping = candidates.join(record_pieces, ["file", "piece"], "left")
    irregular_keys = materialize(
        piece_mapping.filter(~F.col("is_whole").eqNullSafe(True))
        .select(*_CONTENT_KEY_COLUMNS)
        .distinct()
    )
    if irregular_keys.isEmpty():
        return pieces.select("file", "content")

    irregular_keys = broadcast_if_small(irregular_keys, F.octet_length("file") + 64)
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct("piece", F.col("content").cast("string").alias("content"))
        )
    )
    reassembled = (
        pieces.join(irregular_keys, _CONTENT_KEY_COLUMNS, "left_semi")
        .dropDuplicates(_CONTENT_KEY_COLUMNS)
        .join(
            piece_mapping.filter(F.col("record").isNotNull()).select(
                *_CONTENT_KEY_COLUMNS, "record", "piece"
            ),
            _CONTENT_KEY_COLUMNS,
        )
        .groupBy("file", "record")
        .agg(
            F.array_join(sorted_pieces["content"], _SEPARATOR)
            .cast("binary")
            .alias("content")
        )
    )
    return (
        pieces.join(irregular_keys, _CONTENT_KEY_COLUMNS, "left_anti")
        .select("file", "content")
        .union(reassembled.drop("record"))
    )


def _parse_records(contents: DataFrame) -> DataFrame:
    delimiter_size = len(_BLANK_LINE)
    content = F.col("content")
    block = F.col("block")
    header_size = _header_size(content)
    header = F.substring(content, 1, header_size).cast("string")
    records = contents.select(
        "file",
        F.concat(F.when(header.startswith(_MAGIC), "").otherwise(_MAGIC), header).alias(
            "header"
        ),
        F.substring(
            content, header_size + delimiter_size + 1, _block_size(header).cast("int")
        ).alias("block"),
    )
    is_http = F.lower(header_field("header", "Content-Type")).startswith(
        "application/http"
    )
    return records.select(
        "file",
        header_field("header", "WARC-Type").alias("record_type"),
        header_field("header", "WARC-Target-URI").alias("url"),
        "header",
        F.when(
            is_http, F.substring(block, 1, _header_size(block)).cast("string")
        ).alias("http_header"),
        F.when(is_http, F.substr(block, _header_size(block) + delimiter_size + 1))
        .otherwise(block)
        .alias("payload"),
    )
