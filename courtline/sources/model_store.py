"""The model store: stored head-to-head models, one row per saved version.

A store is a base folder with one version of every key and folders of changes
on top. A save writes only its own models, as one more change, and then a small
pointer file that names the base and all changes: the snapshot after the save.
Readers follow the pointer and merge what it names, so they never see a partly
written store, and a failed save leaves the previous snapshot current. After
MAX_CHANGES changes a save writes everything into a new base.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.config import MODEL_KEY, MODEL_SCHEMA
from courtline.functions.names import model_key
from courtline.session import path_exists
from courtline.sources.matches import SourceError, check_columns, read_parquet
from courtline.sources.snapshots import POINTER, current_layers, new_layer, set_layers

#: Changes on top of the base that readers have to merge, at most.
MAX_CHANGES = 16


def check_model_schema(df: DataFrame) -> None:
    """Fail unless the stored model columns are present with their declared types."""
    check_columns(df.schema, [f.name for f in MODEL_SCHEMA.fields], MODEL_SCHEMA, "model table")


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of model versions (a snapshot or any Parquet model table), checking its schema."""
    df = read_parquet(spark, path, "model table")
    check_model_schema(df)
    return df.select([f.name for f in MODEL_SCHEMA.fields])


def current_models(models: DataFrame) -> DataFrame:
    """Keep the newest version of every pair, surface and profile.

    Newest is the latest ``trained_at``, ties broken by the highest
    ``model_id``. Done as a partial aggregate (``max_by``), so one pair with
    many versions never lands whole in one task.
    """
    cols = [c for c in models.columns if c not in MODEL_KEY]
    order = F.struct("trained_at", "model_id")
    picked = models.groupBy(*MODEL_KEY).agg(
        F.max_by(F.struct(*cols), order).alias("m"))
    return picked.select(*MODEL_KEY, *[F.col(f"m.{c}").alias(c) for c in cols])


def version_history(models: DataFrame) -> DataFrame:
    """Number the versions of every pair, surface and profile in the order of saving.

    Adds ``save_rank`` (from 1; ties in time go by ``model_id``),
    ``replaced_at`` (when the next version was saved, NULL for the last) and
    ``is_current``. Trees are left out, so that versions sort as small rows.
    """
    order = Window.partitionBy(*MODEL_KEY).orderBy("trained_at", "model_id")
    columns = ("model_id", *MODEL_KEY, "model_kind", "n_rows", "trained_at")
    return models.select(*columns).withColumns({
        "save_rank": F.row_number().over(order),
        "replaced_at": F.lead("trained_at").over(order),
        "is_current": F.lead("model_id").over(order).isNull()})


def load_models(spark: SparkSession, store: str) -> DataFrame:
    """The current version of every key in a model store (empty when nothing was saved)."""
    layers = [read_models(spark, f"{store}/{name}") for name in current_layers(spark, store)]
    if not layers:
        return spark.createDataFrame([], MODEL_SCHEMA)
    base, changes = layers[0], layers[1:]
    return upsert_models(base, reduce(DataFrame.unionByName, changes)) if changes else base


def upsert_models(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One model per key after saving ``new`` into ``existing``, which has one per key.

    Only keys with new versions are compared; the other models pass through
    without a shuffle when the new keys are few.
    """
    cols = [f.name for f in MODEL_SCHEMA.fields]
    existing, new = existing.select(cols), new.select(cols)
    keys = new.select(*MODEL_KEY).distinct()
    touched = existing.join(keys, list(MODEL_KEY), "left_semi").select(cols)
    return existing.join(keys, list(MODEL_KEY), "left_anti").select(cols).unionByName(
        current_models(touched.unionByName(new)))


def save_models(spark: SparkSession, new: DataFrame, store: str, max_changes: int = MAX_CHANGES) -> str:
    """Upsert model versions into the store; return the path of the folder written.

    ``new`` must have the stored model columns. Keys compare exactly. A save
    never removes another key, and saving the same rows again leaves the
    models in the store unchanged.
    """
    check_model_schema(new)
    layers = current_layers(spark, store)
    compact = len(layers) > max_changes
    rows = upsert_models(load_models(spark, store), new) if compact else current_models(new)
    name = new_layer("change" if layers and not compact else "base")
    rows.write.mode("errorifexists").parquet(f"{store}/{name}")
    set_layers(spark, store, [name] if compact else [*layers, name])
    return f"{store}/{name}"


def with_model_key(models: DataFrame) -> DataFrame:
    return models.withColumn("model_key", model_key("player_1", "player_2", "surface"))


def store_exists(spark: SparkSession, store: str) -> bool:
    return path_exists(spark, f"{store}/{POINTER}")


__all__ = [
    "SourceError", "check_model_schema", "current_models", "load_models", "read_models",
    "save_models", "upsert_models", "version_history", "with_model_key",
]
