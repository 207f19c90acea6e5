"""Routing service settings, loaded from a TOML file."""

import os
import tomllib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskroute.errors import DeskrouteError
from deskroute.runtime.workspace import materialize
from deskroute.sources.database import Database, read_labeled

# When a new model takes effect: at the time its command was sent, or once the model is saved.
WHEN_SENT, WHEN_READY = "sent", "ready"


@dataclass(frozen=True)
class Settings:
    """The service's input and output locations. ``labeled`` is a Parquet path or a database table."""

    labeled: str | Database
    stop_words: str
    commands: str
    tickets: str
    models: str
    output: str
    progress: str
    build_log: str
    messages: str | None = None
    takeover: str = WHEN_SENT

    def __post_init__(self) -> None:
        if self.takeover not in (WHEN_SENT, WHEN_READY):
            raise DeskrouteError(f"takeover is {WHEN_SENT!r} or {WHEN_READY!r}")


def load_settings(path: str) -> Settings:
    config = _read_toml(path)
    try:
        return Settings(**config | {"labeled": _parse_labeled_source(config)})
    except TypeError as error:
        raise DeskrouteError(
            f"{path} does not hold the service's settings: {error}"
        ) from None


def resolve_labeled_source(source: str) -> str | Database:
    """Return the ``labeled`` entry of a ``.toml`` settings file, or a Parquet path unchanged."""
    return (
        _parse_labeled_source(_read_toml(source))
        if source.endswith(".toml")
        else source
    )


def open_labeled(spark: SparkSession, source: str | Database) -> DataFrame:
    """Read the labeled table. A database is snapshotted once so that task retries see the same data."""
    if isinstance(source, Database):
        return materialize(read_labeled(spark, source), "labeled")
    return spark.read.parquet(source)


def _read_toml(path: str) -> dict:
    with open(path, "rb") as file:
        return tomllib.load(file)


def _parse_labeled_source(config: dict) -> str | Database:
    """Parse ``labeled``. For a database, ``user_env`` and ``password_env`` name environment variables."""
    if "labeled" not in config:
        raise DeskrouteError("the settings do not say where the labelled table is")
    if isinstance(config["labeled"], str):
        return config["labeled"]
    db_config = dict(config["labeled"])
    for name in ("user", "password"):
        if env_var := db_config.pop(f"{name}_env", None):
            if env_var not in os.environ:
                raise DeskrouteError(f"the environment variable {env_var} is not set")
            db_config[name] = os.environ[env_var]
    return Database(**db_config)
