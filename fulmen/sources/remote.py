"""Download products from a remote data service that authenticates with OAuth 2 bearer tokens."""

import base64
import json
import shutil
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse, IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from fulmen.functions.names import safe_archive_name
from fulmen.sources.files import SharedFolder, escape_file_name

_REPORT_SCHEMA = pa.schema(
    {
        "product_name": pa.string(),
        "status": pa.string(),
        "size_bytes": pa.int64(),
        "attempts": pa.int32(),
        "error": pa.string(),
    }
)
_RETRYABLE_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
)
_AUTH_FAILURE_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
)


class AuthenticationError(RuntimeError):
    """Raised when the service rejects the key and secret, so no download can succeed."""


@dataclass(frozen=True)
class RemoteService:
    """Endpoints, credentials and connection settings. `product_url` has `{collection}` and `{product}` placeholders."""

    token_url: str
    product_url: str
    key: str = field(repr=False)
    secret: str = field(repr=False)
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 60.0

    def send(self, request: Request) -> HTTPResponse:
        return urlopen(request, timeout=self.timeout_seconds)

    def new_token(self) -> str:
        request = Request(self.token_url, data=b"grant_type=client_credentials")
        credentials = base64.b64encode(f"{self.key}:{self.secret}".encode()).decode()
        request.add_unredirected_header("Authorization", f"Basic {credentials}")
        try:
            with self.send(request) as response:
                return json.load(response)["access_token"]
        except HTTPError as error:
            if error.code in _AUTH_FAILURE_STATUSES:
                raise AuthenticationError(
                    f"The service refused the key and secret ({error.code})"
                ) from None
            raise

    def open_product(self, collection: str, product: str, token: str) -> HTTPResponse:
        request = Request(
            self.product_url.format(
                collection=quote(collection, ""), product=quote(product, "")
            )
        )
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        return self.send(request)


def download_products(
    products_df: DataFrame, service: RemoteService, folder: str
) -> DataFrame:
    """Download each product to `folder` under its `safe_archive_name`, using `service.connections` parallel tasks.

    Returns a `status` for each `product_name`: 'downloaded', 'present' (from an earlier run or task attempt) or
    'failed'. Downloads run lazily when the result is evaluated, so write it once and use the saved copy.
    """
    file_name = safe_archive_name(concat("base_name", lit(".zip"))).alias("file_name")
    downloads_df = products_df.select(
        "product_name", "base_name", "collection_code", file_name
    )
    partitioned_df = downloads_df.repartition(service.connections, "base_name")
    return partitioned_df.mapInArrow(
        partial(_download_batches, service, folder), from_arrow_schema(_REPORT_SCHEMA)
    )


def _download_batches(
    service: RemoteService, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    connection = Connection(service, SharedFolder(folder))
    for batch in batches:
        results = [
            row
            | connection.fetch(
                row["collection_code"], row["base_name"], row["file_name"]
            )
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _REPORT_SCHEMA)


@dataclass
class Connection:
    """A per-task client that caches its access token until the service rejects it."""

    service: RemoteService
    folder: SharedFolder
    token: str | None = field(default=None, repr=False)

    def fetch(
        self, collection: str, product: str, file_name: str | None = None
    ) -> dict:
        name = escape_file_name(file_name or f"{product}.zip")
        for attempt in range(1, self.service.attempts + 1):
            try:
                if (size := self.folder.size_of(name)) is not None:
                    return {"status": "present", "size_bytes": size, "attempts": 0}
                size = self._download(collection, product, name)
                return {"status": "downloaded", "size_bytes": size, "attempts": attempt}
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code == HTTPStatus.UNAUTHORIZED
                ):
                    self.token = None
                if attempt == self.service.attempts or not _is_retryable(error):
                    return {
                        "status": "failed",
                        "attempts": attempt,
                        "error": _describe_error(error),
                    }
                time.sleep(self.service.backoff_seconds * 2 ** (attempt - 1))
        raise ValueError("The service must allow at least one attempt")

    def _download(self, collection: str, product: str, name: str) -> int:
        self.token = self.token or self.service.new_token()
        with self.service.open_product(
            collection, product, self.token
        ) as source, self.folder.create(name) as target:
            shutil.copyfileobj(source, target)
            size = target.tell()
            expected_size = int(source.headers.get("Content-Length", 0))
            if size < expected_size:
                raise IncompleteRead(b"", expected_size - size)
        return size


def _is_retryable(error: Exception) -> bool:
    """Return whether the error may be transient and is worth retrying."""
    if isinstance(error, HTTPError):
        return (
            error.code in _RETRYABLE_STATUSES
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    if isinstance(error, URLError):
        return not isinstance(error.reason, FileNotFoundError)
    return isinstance(error, (ConnectionError, TimeoutError, HTTPException))


def _describe_error(error: Exception) -> str:
    if isinstance(error, HTTPError):
        return f"HTTP {error.code}"
    cause = error.reason if isinstance(error, URLError) else error
    return getattr(cause, "strerror", None) or repr(cause)
