"""A feed that fails in every way, read without losing or repeating a line; its lines are made up for these tests."""

import random

import pytest

from trawl.plans.streams import store_feed
from trawl.streaming.feed import read_range

LINES = ["", " outer spaces ", "carriage return\r", "中文 émoji 😀", "\ttab", "x" * 5000, "", "last"] * 5


def failing_feed(seed):
    """Connections that are refused, cut anywhere (within characters too), or end early, and send pieces of any size."""
    data = [line.encode() + b"\n" for line in LINES]

    def connect(start, in_vain):
        dice = random.Random(f"{seed} {start} {in_vain}")
        if dice.random() < 0.3:
            raise ConnectionRefusedError
        rest = b"".join(data[start:])
        end = dice.choice([dice.randrange(12), dice.randrange(len(rest)), len(rest)])
        at = 0
        while at < end:
            size = dice.choice([1, 7, 3000])
            yield rest[at:min(end, at + size)]
            at += size
        if dice.random() < 0.5:
            raise ConnectionResetError

    return connect


@pytest.mark.parametrize("seed", range(20))
def test_every_line_of_a_range_arrives_once(seed):
    for start, stop in ((0, len(LINES)), (3, 11), (5, 5), (len(LINES) - 1, len(LINES))):
        got = list(read_range(failing_feed(seed), start, stop, patience=60, pause=0))
        assert [(at, line) for at, line, _ in got] == list(enumerate(LINES))[start:stop]


def test_a_dead_feed_raises():
    def dead(start, in_vain):
        raise ConnectionRefusedError("nobody there")

    with pytest.raises(ConnectionError, match="3 connections"):
        list(read_range(dead, 0, 1, patience=3, pause=0))


def test_lines_are_stored_once_over_all_readers(spark):
    def connect(start, in_vain):  # one whole line a connection, then a part of the next; every other attempt is refused
        if in_vain == 0 and start % 2:
            raise ConnectionRefusedError
        yield "\n".join(LINES[start:start + 2]).encode() + (b"" if start + 1 < len(LINES) else b"\n")
        raise ConnectionResetError

    rows = sorted(store_feed(spark, connect, len(LINES)).collect())
    assert [(r.position, r.line) for r in rows] == list(enumerate(LINES))
    assert sorted(r.connection for r in rows) == list(range(1, len(LINES) + 1))
    assert store_feed(spark, connect, 0).count() == 0
