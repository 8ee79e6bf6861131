"""Pure-Python reference model that computes the expected results of loading branch deliveries."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple


class BranchDelivery(NamedTuple):
    folder: str
    day: date
    amounts: Sequence[str] = ()
    listed: Sequence[tuple] = ()
    terminals: Sequence[tuple] = ()
    fault: str | None = None


def simulate_sequential_load(deliveries):
    blocked_folders = set()
    state_by_folder = defaultdict(dict)
    for folder, day, amounts, blacklist, terminals, fault in deliveries:
        if folder in blocked_folders:
            continue
        if fault:
            blocked_folders.add(folder)
            if fault == "damaged":
                yield folder, day, "failed", 0, 0, 0, 0
            continue
        num_versions, state = 0, state_by_folder[folder]
        for key in {*state, *(terminal[0] for terminal in terminals)} - {None}:
            snapshot = {terminal for terminal in terminals if terminal[0] == key}
            current = state.get(key, set())
            num_versions += len(snapshot - current if snapshot else current)
            state[key] = (snapshot - current or current) if snapshot else set()
        total = sum(Decimal(amount.replace(",", ".") or 0) for amount in amounts)
        yield folder, day, "loaded", len(amounts), total, sum(
            d == day for d, _ in blacklist
        ), num_versions
