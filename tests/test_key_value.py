import json
import uuid
from contextlib import nullcontext

import pytest

from shelfsense.sources import key_value, schemas
from tests.samples import NOW, table


def make_fake_connector(request_dir):
    """Return a `connect` function whose fake client records each request as a file in `request_dir`."""

    class FakeClient:
        def pipeline(self, transaction):
            self.commands = []
            return self

        def set(self, name, value, exat):
            self.commands.append([name, value, exat])

        def execute(self):
            (request_dir / uuid.uuid4().hex).write_text(json.dumps(self.commands))

    request_dir.mkdir(exist_ok=True)
    return lambda: nullcontext(FakeClient())


def read_recorded_requests(request_dir):
    return [json.loads(path.read_text()) for path in request_dir.iterdir()]


@pytest.fixture
def sent(tmp_path):
    """Provide a function that sends a store through the fake client and returns the recorded requests."""

    def send(store, key_column):
        key_value.send_lists(
            store, key_column, make_fake_connector(tmp_path), connections=2
        )
        return read_recorded_requests(tmp_path)

    return send


def test_every_homepage_list_is_sent_with_expiry_in_bounded_batches(spark, sent):
    rows = [[f"u{n:04d}", f"[{n}]", NOW + n] for n in range(2_500)]
    requests = sent(table(spark, rows, schemas.HOMEPAGE_STORE), "list_key")
    assert sorted(command for request in requests for command in request) == rows
    assert max(map(len, requests)) == key_value.BATCH_SIZE


def test_cross_sell_lists_are_sent_without_expiry_even_if_empty(spark, sent):
    store = table(spark, [(5_000_000_001, "[]")], schemas.CROSS_SELL_STORE)
    assert sent(store, "product_id") == [[["5000000001", "[]", None]]]
