"""Image enrichment: path keys, object detection, classification and summaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from postlens.session import ship_library_code

from postlens.operators.dedup import latest_by_key

CONFIDENCE_THRESHOLD = 0.25
# Detector classes: 0 is a person; 39, 41 and 46 to 79 are products.
PERSON_CLASS = 0
PRODUCT_CLASSES = (39, 41, *range(46, 80))
CATEGORIES = ("promotional", "product_display", "lifestyle", "other")
BOX_TYPE = "array<struct<class_id:int,class_name:string,confidence:double,bbox:array<double>>>"
_MAX_ID_DIGITS = 18


def image_path_keys(images: DataFrame) -> DataFrame:
    """Message id and channel folder of each image from its path.

    After the first segment equal to 'images', the next segment is the folder
    and the one after it, minus its last extension, must be 1-18 ASCII digits.
    """
    parts = F.split(F.regexp_replace(F.col("path"), r"\\", "/"), "/", -1)
    at = F.array_position(parts, "images")
    folder = F.when(at > 0, F.try_element_at(parts, (at + 1).cast("int")))
    name = F.when(at > 0, F.try_element_at(parts, (at + 2).cast("int")))
    stem = F.regexp_replace(name, r"\.[^.]*\z", "")
    keyed = images.select("path", folder.alias("folder"), stem.alias("stem"))
    return (keyed.filter(F.col("stem").rlike(rf"\A[0-9]{{1,{_MAX_ID_DIGITS}}}\z"))
                 .select("path", "folder", F.col("stem").cast("bigint").alias("message_id")))


def latest_detector_runs(detector_boxes: DataFrame) -> DataFrame:
    """One detector run per image: the latest run_at, then the greater model name."""
    return latest_by_key(detector_boxes, ["image_path"],
                         [F.col("run_at"), F.col("model_name")], payload=["boxes"])


def kept_boxes(boxes: Column, threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """Boxes at or above the threshold; null boxes count as none."""
    return F.coalesce(F.filter(boxes, lambda b: b["confidence"] >= threshold),
                      F.array().cast(BOX_TYPE))


def _any_class(boxes: Column, test) -> Column:
    return F.coalesce(F.exists(boxes, lambda b: test(b["class_id"])), F.lit(False))


def image_category(kept: Column) -> Column:
    """promotional (person and product), product_display, lifestyle (person) or other."""
    person = _any_class(kept, lambda c: c == PERSON_CLASS)
    product = _any_class(kept, lambda c: c.isin(*PRODUCT_CLASSES))
    return (F.when(person & product, "promotional").when(product, "product_display")
             .when(person, "lifestyle").otherwise("other"))


def image_score(kept: Column) -> Column:
    """Highest confidence over the kept boxes, 0.0 without boxes."""
    return F.coalesce(F.array_max(F.transform(kept, lambda b: b["confidence"])), F.lit(0.0))


def top_class(kept: Column) -> Column:
    """Class name of the most confident kept box, the earliest on ties; 'none' without boxes."""
    ranked = F.transform(kept, lambda b, i: F.struct(b["confidence"].alias("c"), (-i).alias("i"),
                                                     b["class_name"].alias("n")))
    return F.when(F.size(kept) > 0, F.array_max(ranked)["n"]).otherwise(F.lit("none"))


def image_classify(detector_boxes: DataFrame) -> DataFrame:
    """Category and score per image from its latest detector run."""
    runs = latest_detector_runs(detector_boxes).withColumn("kept", kept_boxes(F.col("boxes")))
    return runs.select("image_path", image_category(F.col("kept")).alias("image_category"),
                       image_score(F.col("kept")).alias("score"))


def image_summary(path_keys: DataFrame, detector_boxes: DataFrame) -> DataFrame:
    """One detection record per keyed image that has detector output."""
    runs = latest_detector_runs(detector_boxes).withColumn("kept", kept_boxes(F.col("boxes")))
    joined = path_keys.join(runs, path_keys["path"] == runs["image_path"])
    kept = F.col("kept")
    return joined.select(
        "message_id", F.col("folder").alias("channel_name"), F.col("path").alias("image_path"),
        top_class(kept).alias("detected_class"), image_score(kept).alias("confidence_score"),
        image_category(kept).alias("image_category"), F.size(kept).cast("int").alias("num_detections"))


# ------------------------------------------------------------------ inference

# Leading bytes of the image formats the detector accepts.
IMAGE_SIGNATURES = (b"\xff\xd8\xff", b"\x89PNG\r\n\x1a\n", b"GIF87a", b"GIF89a", b"BM")


def looks_like_image(content: bytes | None) -> bool:
    """True when ``content`` starts like a JPEG, PNG, GIF, BMP or WEBP file."""
    if not content:
        return False
    if content[:4] == b"RIFF" and content[8:12] == b"WEBP":
        return True
    return any(content.startswith(sig) for sig in IMAGE_SIGNATURES)


Detector = Callable[[bytes], list[dict]]


def detect_objects(images: DataFrame, model_factory: Callable[[], Detector],
                   threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Run an object detector over image content on the executors.

    ``model_factory`` is called once per task to load the model; the model maps
    image bytes to a list of boxes (class_id, class_name, confidence, bbox).
    Images arrive in Arrow batches (``spark.sql.execution.arrow.maxRecordsPerBatch``
    bounds their size); an image that is not an image or that fails gives an
    empty list.  Boxes below ``threshold`` are
    dropped.  Only path and boxes leave the task, so no image bytes are shuffled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for batch in batches:
            out = []
            for content in batch["content"].tolist():
                boxes = []
                if looks_like_image(content):
                    try:
                        boxes = [b for b in model(bytes(content))
                                 if b.get("confidence") is not None and b["confidence"] >= threshold]
                    except Exception:
                        boxes = []
                out.append(boxes)
            yield pd.DataFrame({"path": batch["path"], "boxes": out})

    ship_library_code()
    return images.select("path", "content").mapInPandas(run, f"path string, boxes {BOX_TYPE}")


def image_format(content: Column) -> Column:
    """Format that the first bytes of a file show: jpeg, png, gif, bmp or webp; null for anything else."""
    head = F.hex(F.substring(content, 1, 12))
    return (F.when(head.startswith("FFD8FF"), "jpeg")
             .when(head.startswith("89504E470D0A1A0A"), "png")
             .when(head.startswith("474946383761") | head.startswith("474946383961"), "gif")
             .when(head.startswith("424D"), "bmp")
             .when(head.startswith("52494646") & head.endswith("57454250") & (F.length(head) == 24), "webp"))


def image_file_check(images: DataFrame) -> DataFrame:
    """Format and status of each image file: ok, empty, not_image or wrong_extension.

    Empty files and those that are no image are not worth a detector's time; a wrong extension does no harm.
    """
    named = F.lower(F.regexp_extract("path", r"\.([^.]*)\z", 1))
    named = F.when(named == "jpg", "jpeg").otherwise(named)
    status = (F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, "empty").when(F.col("format").isNull(), "not_image")
               .when(named != F.col("format"), "wrong_extension").otherwise("ok"))
    return images.withColumn("format", image_format(F.col("content"))).select("path", "format", status.alias("status"))
