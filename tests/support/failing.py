"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from routeloom.storage.location import Location


@contextmanager
def crashing_at(path_part: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before (or `after`) publishing a file under a `path_part` directory."""
    original_publish = Location.publish_text

    def publish_or_crash(location: Location, text: str) -> None:
        path_matches = f"/{path_part}/" in location.uri
        if after or not path_matches:
            original_publish(location, text)
        if path_matches:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated crash"
    ):
        monkeypatch.setattr(Location, "publish_text", publish_or_crash)
        yield
