"""Collection configuration: sources, the named partitions they feed, and their log formats."""

from __future__ import annotations

import configparser
import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import Column, DataFrame

from hitlake.formats import COMBINED, FormatError, LogFormat
from hitlake.operators.enrich import DEFAULT_INDEX
from hitlake.sources.stores import SUPPORTED_SETTINGS_PATTERN

# File layout wildcard. Matches any text, including slashes.
WILDCARD_PATTERN = "%{DATA}"

# Maps keys in a shared AWS credentials file to the equivalent Hadoop settings.
_CREDENTIAL_FILE_KEYS = {
    "aws_access_key_id": "fs.s3a.access.key",
    "aws_secret_access_key": "fs.s3a.secret.key",
    "aws_session_token": "fs.s3a.session.token",
    "region": "fs.s3a.endpoint.region",
}


class ConfigError(ValueError):
    """Raised when the configuration is invalid."""


@dataclass(frozen=True)
class Source:
    """The files whose path is one of ``prefixes`` followed by text matching ``file_layout``."""

    kind: str
    prefixes: tuple[str, ...]
    file_layout: str | None = None

    @classmethod
    def folders(
        cls, paths: Iterable[str | None] | None, file_layout: str | None = None
    ) -> Source:
        """Create a source for the files under the given folders, recursively."""
        prefixes = tuple(
            str(path).rstrip("/") + "/" for path in paths or () if path is not None
        )
        return cls("file", prefixes, file_layout)

    @classmethod
    def bucket(
        cls,
        name: str | None,
        key_prefix: str | None = None,
        file_layout: str | None = None,
    ) -> Source:
        """Create a source for the objects in a bucket whose keys start with ``key_prefix``."""
        return cls(
            "bucket",
            () if name is None else (f"s3://{name}/{key_prefix or ''}",),
            file_layout,
        )

    @property
    def name(self) -> str:
        return ", ".join(self.prefixes)

    def path_regex(self) -> str:
        """Return a regular expression that matches exactly the selected paths."""
        layout = WILDCARD_PATTERN if self.file_layout is None else self.file_layout
        prefix_pattern = (
            "|".join(map(re.escape, self.prefixes)) if self.prefixes else "(?!)"
        )
        return rf"(?s)\A(?:{prefix_pattern}){'.*'.join(map(re.escape, layout.split(WILDCARD_PATTERN)))}\z"


@dataclass(frozen=True)
class Partition:
    """A named collection unit. Only requests that satisfy the SQL predicate ``row_filter`` are stored.

    If ``profile`` is set, the source is listed and read using only that profile.
    """

    name: str
    source: Source
    format_name: str = COMBINED.name
    row_filter: str | None = None
    index: str = DEFAULT_INDEX
    profile: str | None = None


@dataclass(frozen=True)
class Locations:
    """Mappings from source paths to cluster locations, and the credentials to read them with.

    ``mounts`` maps a path prefix to its physical location; the longest matching prefix wins. Rows keep the original
    source paths, so a mount can move without anything being collected twice. ``options`` are Hadoop settings such as
    ``fs.s3a.access.key``; settings not supported by every storage client are rejected. With ``is_profile``, only
    these options apply, and neither the session's nor the host's credentials are used.
    """

    mounts: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    is_profile: bool = False

    def __post_init__(self):
        if unsupported_keys := [
            key
            for key in self.options
            if not re.fullmatch(SUPPORTED_SETTINGS_PATTERN, key)
        ]:
            raise ConfigError(
                f"these settings cannot be honoured: {', '.join(unsupported_keys)}"
            )

    def resolve(self, path: str) -> str:
        mounts = {"": "", "s3://": "s3a://", **self.mounts}
        prefix = max((prefix for prefix in mounts if path.startswith(prefix)), key=len)
        return mounts[prefix] + self.stored_name(path.removeprefix(prefix))

    def stored_name(self, path: str) -> str:
        """Return the name under which a relative path is stored below a mount."""
        return path

    def original_name(self, stored_path: Column) -> Column:
        """Return the original path; the inverse of ``stored_name``."""
        return stored_path


# No mounts; uses the session's credentials.
DEFAULT_LOCATIONS = Locations()


@dataclass(frozen=True)
class Config:
    """The complete configuration for a collection."""

    partitions: tuple[Partition, ...]
    formats: tuple[LogFormat, ...] = (COMBINED,)
    locations: Locations = DEFAULT_LOCATIONS
    profiles: Mapping[str, Locations] = field(default_factory=dict)

    @classmethod
    def from_toml(cls, path: str | Path) -> Config:
        """Load the ``partition``, ``format``, ``profile`` and ``locations`` TOML tables. See the README for examples."""
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            formats = {
                name: _format_from_toml(name, **entry)
                for name, entry in settings.get("format", {}).items()
            }
            partitions = [
                _partition_from_toml(name, **entry)
                for name, entry in settings.get("partition", {}).items()
            ]
            locations = Locations(**settings.get("locations", {}))
            profiles = {
                name: _profile_from_toml(name, **entry)
                for name, entry in settings.get("profile", {}).items()
            }
        except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
            raise ConfigError(f"{path}: {error}") from error
        return cls(
            tuple(partitions),
            tuple({COMBINED.name: COMBINED, **formats}.values()),
            locations,
            profiles,
        )

    def partition(self, name: str) -> Partition:
        for partition in self.partitions:
            if partition.name == name:
                return partition
        raise ConfigError(f"no partition is named {name!r}")

    def format_of(self, partition: Partition) -> LogFormat:
        """Return the partition's format. Raises ``FormatError`` if it is invalid or undefined."""
        for log_format in self.formats:
            if log_format.name == partition.format_name:
                log_format.check()
                return log_format
        raise FormatError(
            f"format {partition.format_name!r} of partition {partition.name!r} is not defined"
        )

    def locations_of(self, profile: str | None) -> Locations:
        """Return the locations for a profile, or the default locations if ``profile`` is None."""
        if profile is None:
            return self.locations
        if profile not in self.profiles:
            raise ConfigError(f"no profile is named {profile!r}")
        return replace(self.profiles[profile], is_profile=True)

    def usable_partitions(self) -> list[Partition]:
        """Return the partitions that have a valid format."""
        valid_format_names = {
            log_format.name for log_format in self.formats if not log_format.problem
        }
        return [
            partition
            for partition in self.partitions
            if partition.format_name in valid_format_names
        ]


def _format_from_toml(
    name: str,
    layout: str | None = None,
    regex: str | None = None,
    description: str | None = None,
) -> LogFormat:
    if (layout is None) == (regex is None):
        raise ConfigError(f"format {name!r} needs either a layout or a regex")
    if regex is None:
        return LogFormat(name, layout, "layout", description)
    return LogFormat(name, regex, "regex", description)


def _profile_from_toml(
    name: str,
    mounts: dict | None = None,
    options: dict | None = None,
    credentials_file: str | None = None,
) -> Locations:
    """Build a profile. Keys can come from section ``name`` of ``credentials_file``, keeping them out of the config."""
    credentials = {}
    if credentials_file is not None:
        parser = configparser.ConfigParser(interpolation=None)
        try:
            parser.read_string(
                Path(credentials_file).expanduser().read_text(encoding="utf-8")
            )
            credentials = {
                _CREDENTIAL_FILE_KEYS.get(key, key): value
                for key, value in parser.items(name)
            }
        except configparser.Error:
            # Suppress the parser's error message, which could leak the file's contents.
            raise ConfigError(
                f"{credentials_file} has no readable section {name!r}"
            ) from None
    return Locations(
        mounts or {},
        credentials | {key: str(value) for key, value in (options or {}).items()},
    )


def _partition_from_toml(
    name: str,
    paths: list[str] | None = None,
    bucket: str | None = None,
    key_prefix: str | None = None,
    file_layout: str | None = None,
    **settings: str,
) -> Partition:
    if isinstance(paths, list) == (bucket is not None):
        raise ConfigError(
            f"partition {name!r} needs either a list of paths or a bucket"
        )
    source = (
        Source.folders(paths, file_layout)
        if bucket is None
        else Source.bucket(bucket, key_prefix, file_layout)
    )
    return Partition(name, source, **settings)


def formats_from_table(formats_df: DataFrame) -> tuple[LogFormat, ...]:
    """Build formats from rows of ``format_name``, ``format_type``, ``layout`` and ``description``."""
    rows = _collect_sorted_rows(formats_df, "format_name")
    return tuple(
        LogFormat(row.format_name, row.layout, row.format_type, row.description)
        for row in rows
    )


def partitions_from_table(partitions_df: DataFrame) -> tuple[Partition, ...]:
    """Build partitions from a DataFrame with the schema of the ``log_partitions`` table."""

    def build_source(row) -> Source:
        if row.source_type == "file":
            return Source.folders(row.paths, row.file_layout)
        if row.source_type == "bucket":
            return Source.bucket(row.bucket_name, row.key_prefix, row.file_layout)
        return Source(row.source_type, prefixes=())

    return tuple(
        Partition(
            row.partition_name,
            build_source(row),
            COMBINED.name if row.format_name is None else row.format_name,
            row.row_filter,
        )
        for row in _collect_sorted_rows(partitions_df, "partition_name")
    )


def _collect_sorted_rows(df: DataFrame, sort_column: str) -> list:
    return sorted(df.collect(), key=lambda row: row[sort_column])
