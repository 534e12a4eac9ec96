"""SQL expressions for geographic coordinates on an integer grid."""

STEPS_PER_DEGREE = 10_000

# Shifts and masks that move bit i of a 32-bit number to bit 2i.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def is_valid_coordinate(lat: str, long: str) -> str:
    """Check whether latitude and longitude are in range; null and NaN are not valid."""
    return f"({lat} BETWEEN -90 AND 90 AND {long} BETWEEN -180 AND 180)"


def quantize_degrees(degrees: str) -> str:
    """Convert degrees to integer ten-thousandths, rounding half away from zero."""
    scaled = f"({degrees} * {STEPS_PER_DEGREE})"
    truncated = f"CAST({scaled} AS BIGINT)"
    return f"({truncated} + CAST(2 * ({scaled} - {truncated}) AS BIGINT))"


def z_order(y: str, x: str) -> str:
    """Return the locality-preserving Z-order code of two coordinates below 2^30 in magnitude."""

    def spread_bits(coordinate: str) -> str:
        bits = f"(CAST({coordinate} AS BIGINT) + {2**30})"
        for shift, mask in _BIT_INTERLEAVE_STEPS:
            bits = f"(({bits} | shiftleft({bits}, {shift})) & {mask})"
        return bits

    return f"(shiftleft({spread_bits(y)}, 1) | {spread_bits(x)})"
