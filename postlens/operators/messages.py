"""From exported posts and lake records to the raw message table.

* ``normalize_posts``: exported post rows to lake records (the scraper's fields).
* ``parse_lake_records``: lake elements to typed rows, or rejects with a reason.
* ``upsert_messages``: keyed merge of a batch over the current raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.slugs import channel_folder
from postlens.functions.times import iso_utc_text, parse_iso_timestamp, utc_timestamp
from postlens.operators.dedup import latest_by_key

IMAGE_ROOT = "data/raw/images"
MAX_CHANNEL_LENGTH = 255
MESSAGE_KEY = ("message_id", "channel_name")
RAW_COLUMNS = ("message_id", "channel_name", "message_date", "message_text", "views",
               "forwards", "has_media", "image_path", "loaded_at")
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_DIGITS = r"\A[0-9]+\z"


def post_has_image(media_kind: Column, mime_type: Column) -> Column:
    """A photo, or a document whose MIME type starts with 'image/' (case-sensitive)."""
    return F.coalesce((media_kind == "photo")
                      | ((media_kind == "document") & mime_type.startswith("image/")),
                      F.lit(False))


def image_target_path(folder: Column, message_id: Column) -> Column:
    """Where the scraper stores a post's image: data/raw/images/<folder>/<id>.jpg."""
    return F.concat(F.lit(IMAGE_ROOT + "/"), folder, F.lit("/"), message_id.cast("string"),
                    F.lit(".jpg"))


def normalize_posts(posts: DataFrame) -> DataFrame:
    """One lake record per exported post row; repeated rows stay.

    Keeps ``fetched_at``, ``date`` and the original ``text`` beside the lake
    fields so that callers can pick the latest fetch of each post.
    """
    date_text = iso_utc_text(F.col("date"))
    has_media = F.col("media_kind").isNotNull()
    image_path = F.when(post_has_image(F.col("media_kind"), F.col("mime_type")),
                        image_target_path(channel_folder(F.col("channel_name")), F.col("id")))
    raw = F.struct(F.col("id").alias("id"), date_text.alias("date"),
                   F.col("text").alias("message"), F.col("views").alias("views"),
                   F.col("forwards").alias("forwards"), has_media.alias("media"),
                   F.coalesce(F.col("entities"), F.array().cast("array<string>")).alias("entities"))
    return posts.select(
        F.col("id").alias("message_id"), "channel_name",
        date_text.alias("message_date"),
        F.coalesce(F.col("text"), F.lit("")).alias("message_text"),
        "views", "forwards", has_media.alias("has_media"), image_path.alias("image_path"),
        raw.alias("_raw"),
        "fetched_at", F.col("date").alias("post_date"), F.col("text").alias("post_text"))


def latest_fetch_order() -> list[Column]:
    """Order of the fetches of one post: latest fetched_at, then greater views,
    forwards, text and date, nulls smallest."""
    return [F.col("fetched_at"), F.col("views"), F.col("forwards"), F.col("post_text"),
            F.col("post_date")]


def typed_batch(normalized: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Normalized posts typed like parsed lake rows, ready to upsert."""
    return normalized.select(
        "message_id", "channel_name", F.col("post_date").alias("message_date"), "message_text",
        "views", "forwards", "has_media", "image_path",
        F.to_json(F.struct("message_id", "channel_name", "message_date", "message_text", "views",
                           "forwards", "has_media", "image_path", "_raw"),
                  {"ignoreNullFields": "false"}).alias("raw_data"),
        utc_timestamp(loaded_at).alias("loaded_at"),
        "fetched_at", "post_text", "post_date")


def _field(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "variant")


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _integer(value: Column, sql_type: str) -> Column:
    """A JSON integer, or a string of ASCII digits, in range of ``sql_type``; else null."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin(*_INT_TYPES), F.try_variant_get(value, "$", sql_type))
             .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast(sql_type)))


def parse_lake_records(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type each lake element into a raw message row, or reject it with a reason.

    Reasons, in this order: 'null_key' (message_id or channel_name null or
    missing; message_id must be a JSON integer or a digit string),
    'bad_channel' (more than 255 characters), 'bad_number' (views or forwards
    present but not an integer in int range).  Rejected rows keep file_path and
    position only.  Good rows keep the whole record as ``raw_data``.  ``keep`` names
    further columns of the input to pass on.
    """
    e = F.col("element")
    mid_v, chan_v = _field(e, "message_id"), _field(e, "channel_name")
    views_v, fwd_v = _field(e, "views"), _field(e, "forwards")
    message_id = _integer(mid_v, "bigint")
    channel = F.try_variant_get(chan_v, "$", "string")
    views, forwards = _integer(views_v, "int"), _integer(fwd_v, "int")
    reason = (F.when(message_id.isNull() | channel.isNull(), F.lit("null_key"))
               .when(F.length(channel) > MAX_CHANNEL_LENGTH, F.lit("bad_channel"))
               .when((_present(views_v) & views.isNull()) | (_present(fwd_v) & forwards.isNull()),
                     F.lit("bad_number")))
    typed = scanned.select(
        "file_path", "written_at", "position",
        message_id.alias("message_id"), channel.alias("channel_name"),
        parse_iso_timestamp(F.try_variant_get(e, "$.message_date", "string")).alias("message_date"),
        F.coalesce(F.try_variant_get(e, "$.message_text", "string"), F.lit("")).alias("message_text"),
        views.alias("views"), forwards.alias("forwards"),
        F.coalesce(F.try_variant_get(e, "$.has_media", "boolean"), F.lit(False)).alias("has_media"),
        F.try_variant_get(e, "$.image_path", "string").alias("image_path"),
        F.col("record").alias("raw_data"),
        reason.alias("reason"), *keep)
    good = F.col("reason").isNull()
    kept = [c for c in typed.columns if c not in ("file_path", "written_at", "position", "reason", *keep)]
    return typed.select("file_path", "written_at", "position",
                        *[F.when(good, F.col(c)).alias(c) for c in kept], "reason", *keep)


def current_from_lake(parsed: DataFrame) -> DataFrame:
    """Good parsed rows with the lake file's written_at as loaded_at."""
    return (parsed.filter(F.col("reason").isNull())
                  .withColumn("loaded_at", F.col("written_at")))


def upsert_messages(current: DataFrame, batch: DataFrame, keep_raw_data: bool = True) -> DataFrame:
    """The raw message table: one row per key of either input.

    ``current`` holds parsed lake rows (file_path, written_at, position) and
    ``batch`` typed export rows (fetched_at, post_text, post_date).  Within the
    current rows the latest file wins (written_at, then path, then position);
    within the batch the latest fetch; a batch row always replaces the current
    one, every column included.  Everything happens in one keyed aggregate, so
    the merge costs a single shuffle.  Keys compare exactly.  Without
    ``keep_raw_data`` the audit copy of each record is left out, which keeps
    it out of the shuffle when only the typed columns are needed.
    """
    cols = list(RAW_COLUMNS) + (["raw_data"] if keep_raw_data else [])
    cur = current.select(*cols, F.struct(
        F.lit(0).alias("p"), F.col("written_at").alias("t"), F.col("file_path").alias("f"),
        F.col("position").cast("int").alias("n"), F.lit(None).cast("int").alias("v"),
        F.lit(None).cast("int").alias("w"), F.lit(None).cast("string").alias("x"),
        F.lit(None).cast("timestamp").alias("d")).alias("version"))
    new = batch.select(*cols, F.struct(
        F.lit(1).alias("p"), F.col("fetched_at").alias("t"), F.lit(None).cast("string").alias("f"),
        F.lit(None).cast("int").alias("n"), F.col("views").alias("v"),
        F.col("forwards").alias("w"), F.col("post_text").alias("x"),
        F.col("post_date").alias("d")).alias("version"))
    both = cur.unionByName(new)
    return latest_by_key(both, MESSAGE_KEY, [F.col("version")], payload=cols[2:])


def latest_lake_rows(parsed: DataFrame) -> DataFrame:
    """The raw message table of a lake that a scrape was merged into: one row per exact key.

    ``parsed`` has typed lake rows with ``from_batch``.  A scraped record wins; among older ones the latest
    file does (written_at, then path, then position).
    """
    good = parsed.filter(F.col("reason").isNull()).withColumn("loaded_at", F.col("written_at"))
    return latest_by_key(good, MESSAGE_KEY, [F.col(c) for c in ("from_batch", "written_at", "file_path", "position")],
                         payload=[*RAW_COLUMNS[2:], "raw_data"])


def message_history(normalized: DataFrame) -> DataFrame:
    """Every version of each post with its period of validity.

    Copies with the same ``fetched_at`` count once, the greatest by views, forwards, text, date, has_media and
    image_path (nulls smallest).  Neighbouring copies that say the same form one version, numbered from 1;
    a value that comes back later starts a new one.  ``valid_to`` is null for the last version.
    """
    fields = ("views", "forwards", "post_text", "post_date", "has_media", "image_path")
    copies = (normalized.groupBy(*MESSAGE_KEY, "fetched_at").agg(F.max(F.struct(*fields)).alias("c"))
              .select(*MESSAGE_KEY, "fetched_at",
                      F.struct(F.col("c.post_date").alias("message_date"), F.coalesce("c.post_text", F.lit("")).alias("message_text"),
                               "c.views", "c.forwards", "c.has_media", "c.image_path").alias("now")))
    in_time = Window.partitionBy(*MESSAGE_KEY).orderBy("fetched_at")
    versions = copies.withColumn("before", F.lag("now").over(in_time)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return versions.select(*MESSAGE_KEY, F.row_number().over(in_time).cast("int").alias("version"),
                           F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "now.*")
