"""Snake draft simulation. The module imports only the standard library, so it can be serialized with a task."""

from collections.abc import Mapping, Sequence


def simulate_draft(
    positions: Sequence[str],
    slots: Mapping[str, int],
    preferences: Sequence[Sequence[int]],
) -> list[list[int]]:
    """Simulate a snake draft and return each seat's picks as indices into ``positions``.

    The pick order reverses after each round. Each seat drafts its highest-ranked available player whose position
    still has an open slot. A skipped player can never become eligible for that seat again.
    """
    candidates = [iter(ranking) for ranking in preferences]
    open_slots = [dict(slots) for _ in preferences]
    teams = [[] for _ in preferences]
    drafted = set()
    pick_order = range(len(preferences))
    while True:
        n_drafted = len(drafted)
        for seat in pick_order:
            for player in candidates[seat]:
                if player not in drafted and open_slots[seat][positions[player]] > 0:
                    open_slots[seat][positions[player]] -= 1
                    teams[seat].append(player)
                    drafted.add(player)
                    break
        if len(drafted) == n_drafted:
            return teams
        pick_order = pick_order[::-1]
