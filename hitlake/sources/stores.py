"""Executor-side access to file systems and object stores, configured from Hadoop settings.

This module is pickled by value for the executors, so it must not import anything else from this package.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop's ``fs.s3a.`` settings to the equivalent Arrow ``S3FileSystem`` arguments.
_S3_ARGUMENTS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_OPTIONS = (
    "aws.credentials.provider",
    "path.style.access",
    "connection.ssl.enabled",
)
# Credential providers that map to those arguments or to Arrow's default credential chain.
_SUPPORTED_PROVIDERS = {
    "AnonymousAWSCredentialsProvider",
    "AssumedRoleCredentialProvider",
    "DefaultCredentialsProvider",
    "EnvironmentVariableCredentialsProvider",
    "IAMInstanceCredentialsProvider",
    "SimpleAWSCredentialsProvider",
    "TemporaryAWSCredentialsProvider",
}
# Hadoop config prefixes for the credentials of other stores, none of which can be passed to Arrow.
_UNSUPPORTED_CREDENTIAL_PREFIXES = {
    "gs": "fs.gs.auth.",
    "abfs": "fs.azure.account.",
    "abfss": "fs.azure.account.",
}

# Patterns for the supported Hadoop settings (global or per-bucket), and for all settings that must be inspected.
SUPPORTED_SETTINGS_PATTERN = rf"fs\.s3a\.(bucket\..+\.)?({'|'.join(map(re.escape, [*_S3_ARGUMENTS, *_S3_OPTIONS]))})"
RELEVANT_SETTINGS_PATTERN = f"^({SUPPORTED_SETTINGS_PATTERN}$|{'|'.join(map(re.escape, _UNSUPPORTED_CREDENTIAL_PREFIXES.values()))})"


class CredentialError(ValueError):
    """Raised when opening a store would use credentials other than the configured ones."""


class ListingEntry(NamedTuple):
    """A path relative to the listed folder. ``size`` and ``modified`` are None for subfolders."""

    name: str
    size: int | None
    modified: int | None


class FileSystems:
    """Opens Hadoop-style URIs, caching one client per bucket or cluster.

    With ``own_credentials_only``, bucket access never falls back to the machine's default credentials.
    """

    def __init__(self, settings: Mapping[str, str], own_credentials_only: bool = False):
        self._settings = dict(settings)
        self._own_credentials_only = own_credentials_only
        self._clients: dict[str, fs.FileSystem] = {}

    def s3_arguments(self, bucket: str) -> dict[str, Any]:
        """Translate a bucket's Hadoop settings into Arrow ``S3FileSystem`` arguments."""

        def get_setting(key: str) -> str:
            return (
                self._settings.get(f"fs.s3a.bucket.{bucket}.{key}")
                or self._settings.get(f"fs.s3a.{key}")
                or ""
            )

        arguments = {
            name: get_setting(key)
            for key, name in _S3_ARGUMENTS.items()
            if get_setting(key)
        }
        providers = set(
            re.findall(r"(\w+)\s*(?:,|$)", get_setting("aws.credentials.provider"))
        )
        if unsupported_providers := providers - _SUPPORTED_PROVIDERS:
            raise CredentialError(
                f"the credential provider {min(unsupported_providers)} cannot be honoured"
            )
        if providers == {"AnonymousAWSCredentialsProvider"}:
            arguments = {
                name: arguments[name]
                for name in ("endpoint_override", "region")
                if name in arguments
            }
            arguments["anonymous"] = True
        auth_methods = arguments.keys() & {"access_key", "role_arn", "anonymous"}
        if len(auth_methods) > 1 or ("access_key" in arguments) != (
            "secret_key" in arguments
        ):
            raise CredentialError(f"bucket {bucket} needs either both keys or a role")
        if self._own_credentials_only and not auth_methods:
            raise CredentialError(f"the profile has no credentials for bucket {bucket}")
        return arguments | {
            "force_virtual_addressing": get_setting("path.style.access").lower()
            != "true",
            "scheme": (
                "http"
                if get_setting("connection.ssl.enabled").lower() == "false"
                else "https"
            ),
        }

    def _connect(self, scheme: str, authority: str) -> fs.FileSystem:
        if scheme.startswith("s3"):
            return fs.S3FileSystem(**self.s3_arguments(authority))
        if (prefix := _UNSUPPORTED_CREDENTIAL_PREFIXES.get(scheme)) and any(
            key.startswith(prefix) for key in self._settings
        ):
            raise CredentialError(f"the settings {prefix}* cannot be honoured")
        return fs.FileSystem.from_uri(f"{scheme}://{authority}")[0]

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, remainder = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
        authority, _, path = remainder.removeprefix("//").partition("/")
        root_uri = f"{scheme}://{authority}"
        if root_uri not in self._clients:
            self._clients[root_uri] = self._connect(scheme, authority)
        container = "" if scheme in ("hdfs", "viewfs") else authority.partition("@")[0]
        return self._clients[root_uri], f"{container}/{path}"

    def reaches(self, uri: str) -> bool:
        """Return whether a folder or bucket exists and is accessible."""
        client, path = self.locate(uri)
        try:
            return client.get_file_info(path.rstrip("/")).type == fs.FileType.Directory
        except OSError:
            return False

    def open(self, uri: str) -> pa.NativeFile:
        client, path = self.locate(uri)
        return client.open_input_file(path)

    def walk(
        self, uri: str, subfolder: str = "", recursive: bool = False
    ) -> Iterator[ListingEntry]:
        """Yield the files in a folder or its ``subfolder``. Non-recursive listings also include folders."""
        client, path = self.locate(uri)
        base_path = path.rstrip("/") + "/"
        for info in client.get_file_info(
            fs.FileSelector(
                base_path + subfolder, allow_not_found=True, recursive=recursive
            )
        ):
            if info.is_file:
                yield ListingEntry(
                    info.path.removeprefix(base_path), info.size, info.mtime_ns
                )
            elif info.type == fs.FileType.Directory and not recursive:
                yield ListingEntry(info.path.removeprefix(base_path), None, None)

    def create(self, uri: str) -> pa.NativeFile:
        client, path = self.locate(uri)
        client.create_dir(path.rpartition("/")[0])
        return client.open_output_stream(path, compression=None)
