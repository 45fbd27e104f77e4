"""Derive the traffic that each vehicle observes at its junction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.text import category_index
from foldwise.functions.traffic import MOVES
from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe

JUNCTION_KEY = ("run_id", "tick", "x", "y")
# Heading unit vectors, ordered so that traffic from a vehicle's right has the next heading.
HEADINGS = ((1, 0), (0, -1), (-1, 0), (0, 1))
# Offset in HEADINGS from a vehicle's own heading to that of the traffic on each side.
SIDES = {"oncoming": 2, "from_left": 3, "from_right": 1}


def _aggregate_signals(heading: int) -> Column:
    """Aggregate the vehicles with the given heading into one signalled move per side."""
    forward = MOVES.index("forward")
    left = MOVES.index("left")
    has_heading = F.col("heading") == heading
    move = F.col("move")
    vehicle_id = F.col("vehicle_id")
    fallback_move = F.max_by(move, F.when(has_heading, vehicle_id))
    overrides = {
        "oncoming": F.max(F.when(has_heading & (move == left), move)),
        "from_left": F.max(F.when(has_heading & (move == forward), move)),
        "from_right": F.min_by(
            move, F.when(has_heading & move.isin(forward, left), vehicle_id)
        ),
    }
    return F.struct(
        *(
            F.coalesce(override, fallback_move).alias(side)
            for side, override in overrides.items()
        )
    )


def sensed_traffic(positions_df: DataFrame) -> DataFrame:
    """Return the intended moves of oncoming, left and right traffic for each vehicle and tick.

    To avoid a pairwise self-join, each junction is aggregated to one fixed-width row of signals from its
    four approaches and joined back, so the cost is linear in the number of vehicles at a junction.
    Tracked vehicles observe other traffic but are excluded from the signals.
    """
    heading_conditions = [(F.col("hx") == x) & (F.col("hy") == y) for x, y in HEADINGS]
    heading = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(heading_conditions)
        )
    )
    vehicles_df = positions_df.select(
        *JUNCTION_KEY,
        "vehicle_id",
        heading.alias("heading"),
        category_index("waypoint", MOVES).alias("move"),
        F.col("is_primary").eqNullSafe(True).alias("tracked"),
    ).dropna()
    junctions_df = checkpoint_dataframe(
        vehicles_df.filter(~F.col("tracked"))
        .groupBy(*JUNCTION_KEY)
        .agg(F.array(*map(_aggregate_signals, range(len(HEADINGS)))).alias("signals"))
    )

    def get_observed_move(side: str) -> Column:
        signal = F.col("signals")[(F.col("heading") + SIDES[side]) % len(HEADINGS)][
            side
        ]
        return F.coalesce(F.get(F.lit(list(MOVES)), signal), F.lit("none")).alias(side)

    return join_lookup(
        vehicles_df.distinct(), junctions_df, JUNCTION_KEY, keys_like=vehicles_df
    ).select("run_id", "tick", "vehicle_id", *map(get_observed_move, SIDES))
