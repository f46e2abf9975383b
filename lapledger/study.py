"""Study constants: seasons, eras, outcome codes and thresholds."""

from lapledger.functions.binning import Bins

# Inclusive range of seasons analysed. Pit stop timing data starts one season later.
FIRST_SEASON = 2010
LAST_SEASON = 2024
SEASON_WITHOUT_PIT_DATA = 2010

# Regulation eras, the single-season era, and the eras grouped into two periods.
ERAS = Bins(
    edges=(2009, 2013, 2020, 2021, 2024),
    labels=("2010-2013", "2014-2020", "2021", "2022-2024"),
)
ONE_SEASON_ERA = 2021
STUDY_PERIODS = Bins(edges=(2009, 2020, 2024), labels=("early", "recent"))

# Outcome codes: retired, withdrew, disqualified, not classified, failed to qualify, excluded.
OUTCOME_CODES = ("R", "W", "D", "N", "F", "E")
NON_START_CODES = ("W", "F", "E")
LEAD_LAP_STATUS = 1

# Grid positions. Zero is a sentinel for a pit-lane start, not an actual position.
PIT_LANE_GRID = 0
LAST_GRID_SLOT = 25
GRID_BANDS = Bins(
    edges=(0, 5, 10, 15, 25), labels=("P1-P5", "P6-P10", "P11-P15", "P16+")
)

# Pit stops at or above this duration reflect a race suspension rather than pit crew performance.
LONG_STOP_MS = 60_000

# Statistical analysis parameters.
MIN_RACES_PER_CIRCUIT = 5
SIGNIFICANCE_LEVEL = 0.05
BOOTSTRAP_RESAMPLES = 10_000
SEED = 42
