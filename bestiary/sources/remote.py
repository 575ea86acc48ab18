"""Download source files and sprites in parallel on the executors."""

import random
import shutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from posixpath import dirname
from time import sleep
from urllib.error import HTTPError
from urllib.request import urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.pictures import SPRITE_BASE_URL
from bestiary.operators.relational import literal_rows, spread
from bestiary.plans.sprites import get_expected_sprites
from bestiary.shipping import ship_package
from bestiary.sources.files import read_source_files
from bestiary.sources.raw import RawSources, SourceError
from bestiary.sources.schemas import SOURCE_FILES
from bestiary.storage.direct import open_location
from bestiary.storage.folder import Folder
from bestiary.storage.scratch import materialize

TIMEOUT_SECONDS = 30
# Retry policy for sprite downloads: backoff delays and the HTTP statuses to retry.
RETRY_BACKOFF_SECONDS = (1, 4, 16)
RETRYABLE_STATUS_CODES = (408, 425, 429, 500, 502, 503, 504)
CONNECTIONS_PER_TASK = 4


def fetch_remote_sources(
    spark: SparkSession,
    site: str,
    target: str,
    picture_site: str = SPRITE_BASE_URL,
    parts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Download the 27 source files, then the three sprites for each form they list.

    Each source is fetched from ``<site>/<name>.csv`` unless ``parts`` lists its part files, each
    with its own header. Files are written to ``<target>/csv/<name>.csv/``, and ``target`` must be
    new or empty. A failed source download raises ``SourceError``. Sprites are written directly to
    the raw table ``sprite_files`` in ``target``, with null content for failed downloads.

    Return one row per download, with ``kind``, ``path``, ``status`` and ``byte_count``.
    """

    def download_sprites(paths: DataFrame) -> DataFrame:
        return fetch_sprites(spread(paths, "path"), picture_site)

    return fetch_sources(spark, site, target, download_sprites, parts)


def fetch_sources(
    spark: SparkSession,
    site: str,
    target: str,
    pictures_at: Callable[[DataFrame], DataFrame],
    parts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Download sources like ``fetch_remote_sources``, using a custom sprite loader.

    ``pictures_at`` must return one ``sprite_files`` row for each input ``path``.
    """
    folder = Folder(spark, target)
    sources = RawSources(spark, target)
    if folder.children("."):
        raise FileExistsError(f"{target} is not empty")
    parts_by_source = {name: [f"{name}.csv"] for name in SOURCE_FILES} | dict(
        parts or {}
    )
    download_requests = [
        {
            "path": f"{name}.csv/part-{index:06d}.csv",
            "url": f"{site.rstrip('/')}/{part}",
        }
        for name in SOURCE_FILES
        for index, part in enumerate(parts_by_source[name])
    ]
    csv_df = materialize(
        download_files(literal_rows(spark, download_requests), folder.uri("csv"))
    )
    failures = [
        f"{row.path} ({row.error})"
        for row in csv_df.filter("error IS NOT NULL").collect()
    ]
    if failures:
        raise SourceError(f"Could not fetch from {site}: {', '.join(failures)}")

    forms_df = read_source_files(spark, {"forms": folder.path("csv/forms.csv")})
    paths_df = get_expected_sprites(
        forms_df.filter("id IS NOT NULL").select("id").distinct()
    )
    pictures_at(paths_df).write.parquet(sources.path("sprite_files"))

    sprites_df = sources.table("sprite_files").selectExpr(
        "'picture'", "path", "length(content)"
    )
    downloads_df = csv_df.selectExpr("'source' AS kind", "path", "byte_count").union(
        sprites_df
    )
    status = "CASE sign(byte_count) WHEN 1 THEN 'stored' WHEN 0 THEN 'empty' ELSE 'failed' END"
    return downloads_df.selectExpr("kind", "path", f"{status} AS status", "byte_count")


def download_files(requests_df: DataFrame, target_uri: str) -> DataFrame:
    """Stream each ``url`` to its ``path`` in shared storage and return ``byte_count`` or ``error``.

    Each file is written to a temporary path and renamed when complete, so task retries are safe.
    """

    def download_file(path: str, url: str) -> dict[str, object]:
        fs, root = open_location(target_uri)
        fs.create_dir(dirname(f"{root}/{path}"))
        temp_path = f"{root}/_{uuid4().hex}"
        try:
            with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                with fs.open_output_stream(temp_path) as output:
                    shutil.copyfileobj(response, output)
                    size = output.tell()
                if size != int(response.headers.get("Content-Length", size)):
                    raise OSError(f"the transfer broke off after {size} bytes")
        except (OSError, HTTPException) as error:
            return {"path": path, "error": repr(error)}
        fs.move(temp_path, f"{root}/{path}")
        return {"path": path, "byte_count": size}

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"path": pa.string(), "byte_count": pa.int64(), "error": pa.string()}
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [download_file(**row) for row in batch.to_pylist()], schema
            )

    ship_package(requests_df.sparkSession)
    return requests_df.mapInArrow(
        download_batches, "path string, byte_count bigint, error string"
    )


def fetch_sprites(paths: DataFrame, site: str) -> DataFrame:
    """Fetch each ``path`` from ``site`` as a ``sprite_files`` row, with null content on failure."""

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(CONNECTIONS_PER_TASK) as pool:
            for batch in batches:
                urls = [
                    f"{site.rstrip('/')}/{path}" for path in batch["path"].to_pylist()
                ]
                contents = list(pool.map(fetch_picture, urls))
                yield batch.append_column("content", pa.array(contents, pa.binary()))

    ship_package(paths.sparkSession)
    sprites_df = paths.select("path").mapInArrow(
        fetch_batches, "path string, content binary"
    )
    return sprites_df.selectExpr("path", "current_timestamp() AS landed_at", "content")


def fetch_picture(url: str) -> bytes | None:
    """Fetch ``url``, retrying transient errors with backoff. Return ``None`` on failure."""
    for delay in (0, *RETRY_BACKOFF_SECONDS):
        # Add jitter so tasks that failed together do not all retry at the same time.
        sleep(delay * random.uniform(1, 1.5))
        try:
            with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                return response.read()
        except HTTPError as error:
            if error.code not in RETRYABLE_STATUS_CODES:
                break
        except (OSError, HTTPException) as error:
            if isinstance(getattr(error, "reason", None), FileNotFoundError):
                break
    return None
