"""Load the exchange configuration from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path

from waybill.errors import DefinitionError
from waybill.model import StreamSpec, validate_unique_streams


@dataclass(frozen=True)
class ExchangeConfig:
    """Database, storage location and stream definitions for an exchange."""

    database: str
    location: str
    streams: list[StreamSpec]


def read_config(path: str | Path) -> ExchangeConfig:
    """Read ``database``, ``location`` and one ``[streams.NAME]`` section per ``StreamSpec``."""
    try:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        streams = [
            StreamSpec(name, **options)
            for name, options in settings.pop("streams", {}).items()
        ]
        return ExchangeConfig(streams=validate_unique_streams(streams), **settings)
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise DefinitionError(f"can't use {path}: {error}") from error
