"""Write published lists to the key-value server that serves them to the shop."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BATCH_SIZE = 1_000
CONNECTIONS = 16


@dataclass(frozen=True)
class KeyValueSink:
    """Sink for published lists, with one client factory (see `send_lists`) per store.

    The stores are 'homepage', 'cross_sell' and 'alternatives'. Stores missing from `connectors` are skipped.
    """

    connectors: Mapping[str, Callable]
    connections: int = CONNECTIONS

    def send(self, store_name: str, lists: DataFrame) -> None:
        """Write `lists` to the named store, using the first column as the key."""
        if store_name in self.connectors:
            send_lists(
                lists, lists.columns[0], self.connectors[store_name], self.connections
            )


def send_lists(
    lists: DataFrame, key: str, client_factory: Callable, connections: int = CONNECTIONS
) -> None:
    """Set each `key` to its `list_json`, expiring at `expires_at` if that column is present.

    `client_factory` is called in each task and returns a client compatible with `redis.Redis`. Expiry
    times are absolute, so writes are idempotent across task retries and reruns.
    Unlike the stored table, which is updated atomically, the server is updated one key at a time.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with client_factory() as client:
            for batch in batched(rows, BATCH_SIZE):
                pipeline = client.pipeline(transaction=False)
                for list_key, list_json, expires_at in batch:
                    pipeline.set(list_key, list_json, exat=expires_at)
                pipeline.execute()

    expiry = F.col("expires_at") if "expires_at" in lists.columns else F.lit(None)
    lists.repartition(connections, key).select(
        F.col(key).cast("string"), "list_json", expiry
    ).foreachPartition(write_partition)


def redis_connector(url: str) -> Callable:
    """Return a client factory for a Redis URL. Requires the `redis` package on the executors."""

    def connect():
        import redis

        return redis.Redis.from_url(url)

    return connect
