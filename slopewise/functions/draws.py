"""Deterministic pseudorandom numbers derived from a seed and a row's keys.

Unlike ``rand(seed)``, they do not depend on partitioning or row order, so a retried task or a
rerun on reshuffled input produces the same values. Different salts give independent values.
"""

DEFAULT_SEED = 42


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Generate a uniform random number in the open interval (0, 1)."""
    bits = f"shiftrightunsigned(xxhash64({seed:d}L, '{salt}', {', '.join(keys)}), 12)"
    return f"(({bits} + 0.5D) / {2**52}D)"


def sample_distinct_positions(seed: int, key: str, count: str, size: str) -> str:
    """Sample ``min(count, size)`` distinct positions from 1 to ``size``, in random order.

    Each step samples a rank among the unused positions and then offsets it past the used ones, so
    the cost depends only on ``count``, and a smaller sample is a prefix of a larger one.
    """
    rank = f"1 + floor({uniform(seed, 'position', key, 'size(picks)')} * ({size} - size(picks)))"
    position = (
        f"aggregate(sort_array(picks), {rank}, (at, pick) -> at + int(pick <= at))"
    )
    return (
        f"aggregate(array_repeat(0, int(least({count}, {size}))), cast(array() AS array<bigint>),"
        f" (picks, turn) -> array_append(picks, {position}))"
    )
