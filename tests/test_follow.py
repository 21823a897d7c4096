"""The offsets of a followed API: every page that can be read is asked for once, also after a stop."""

from __future__ import annotations

import json

import pytest

from keysync.streaming.follow import PageFollower


def save(root, read: str, entity: str, sizes: list[int | None]) -> None:
    """Replies with so many records; None stands for a page that fails."""
    for page, size in enumerate(sizes):
        if size is not None:
            folder = root / "api" / f"read={read}" / f"entity={entity}" / f"skip={page * 2}"
            folder.mkdir(parents=True)
            (folder / "part-0.txt").write_text(json.dumps([{"code": f"{page}-{k}"} for k in range(size)]))


def follower(root) -> PageFollower:
    options = {"transport": "keysync.streaming.follow:SavedReads", "root": str(root / "api"), "notes": str(root / "notes")}
    return PageFollower(options | {"entities": '["A", "B"]', "limit": "2"})


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3, 5])
def test_every_page_once(tmp_path, stop_after):
    long = [2] * 3 + [None] * 6 + [2] * 20 + [None, 2, 1]
    save(tmp_path, "2026-01-01", "A", long)
    save(tmp_path, "2026-01-01", "B", [2, 0])
    save(tmp_path, "2026-01-02", "A", [None, 1])
    reader = follower(tmp_path)
    at, landed, batches = reader.initialOffset(), [], 0
    while (then := reader.latestOffset()) != at:
        for part in reader.partitions(at, then):
            landed += [(str(read), entity, skip) for read, entity, skip, _, _, n in reader.read(part) if n is not None]
        batches += 1
        if batches == stop_after:
            # A new reader learns from the last planned batch where the old one was.
            reader = follower(tmp_path)
            reader.partitions(at, then)
        at = then
    want = [("2026-01-01", "A", 2 * page) for page, size in enumerate(long) if size is not None]
    want += [("2026-01-01", "B", 0), ("2026-01-01", "B", 2), ("2026-01-02", "A", 2)]
    assert sorted(landed) == sorted(want) and batches == 4
