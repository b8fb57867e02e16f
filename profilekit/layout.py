"""Sample schema: one atmospheric column with 556 inputs and 368 targets on 60 levels.

``pos`` indexes all 924 values, inputs first; ``target_idx`` indexes only the targets. Each profile
has its own group (``grp``), and the input scalars and target scalars form one group each.
"""

LEVELS = 60
GRID_COLUMNS = 384
STEP_SECONDS = 1200.0

# Simulation variables by category, in the column order of the wide-format files.
STATE_PROFILES = (
    "state_t",
    "state_q0001",
    "state_q0002",
    "state_q0003",
    "state_u",
    "state_v",
)
INPUT_SCALARS = (
    "state_ps",
    "pbuf_SOLIN",
    "pbuf_LHFLX",
    "pbuf_SHFLX",
    "pbuf_TAUX",
    "pbuf_TAUY",
    "pbuf_COSZRS",
    "cam_in_ALDIF",
    "cam_in_ALDIR",
    "cam_in_ASDIF",
    "cam_in_ASDIR",
    "cam_in_LWUP",
    "cam_in_ICEFRAC",
    "cam_in_LANDFRAC",
    "cam_in_OCNFRAC",
    "cam_in_SNOWHLAND",
)
GAS_PROFILES = ("pbuf_ozone", "pbuf_CH4", "pbuf_N2O")
TARGET_PROFILES = (
    "ptend_t",
    "ptend_q0001",
    "ptend_q0002",
    "ptend_q0003",
    "ptend_u",
    "ptend_v",
)
TARGET_SCALARS = (
    "cam_out_NETSW",
    "cam_out_FLWDS",
    "cam_out_PRECSC",
    "cam_out_PRECC",
    "cam_out_SOLS",
    "cam_out_SOLL",
    "cam_out_SOLSD",
    "cam_out_SOLLD",
)


def level_names(profile: str) -> tuple[str, ...]:
    """Return a profile's 60 column names, ordered from the top of the atmosphere down."""
    return tuple(f"{profile}_{level}" for level in range(LEVELS))


GROUPS = (
    *map(level_names, STATE_PROFILES),
    INPUT_SCALARS,
    *map(level_names, GAS_PROFILES),
    *map(level_names, TARGET_PROFILES),
    TARGET_SCALARS,
)
COLUMN_NAMES = tuple(name for group in GROUPS for name in group)
COLUMN_GROUPS = tuple(grp for grp, group in enumerate(GROUPS) for _ in group)
POSITIONS = {name: pos for pos, name in enumerate(COLUMN_NAMES)}

N_COLUMNS = len(COLUMN_NAMES)
N_INPUTS = POSITIONS["ptend_t_0"]
N_TARGETS = N_COLUMNS - N_INPUTS
INPUT_NAMES = COLUMN_NAMES[:N_INPUTS]
TARGET_NAMES = COLUMN_NAMES[N_INPUTS:]

# Value columns that follow sample_id in each kind of wide-format file.
NAMES_BY_KIND = {"train": COLUMN_NAMES, "test": INPUT_NAMES, "template": TARGET_NAMES}

# The profile view reshapes the inputs to 25 channels per level, repeating scalars across all levels.
INPUT_PROFILES = STATE_PROFILES + GAS_PROFILES
CHANNELS = INPUT_PROFILES + INPUT_SCALARS
PROFILE_STARTS = tuple(POSITIONS[f"{profile}_0"] for profile in INPUT_PROFILES)
SCALAR_POSITIONS = tuple(POSITIONS[scalar] for scalar in INPUT_SCALARS)
N_OUTPUT_CHANNELS = len(TARGET_PROFILES) + len(TARGET_SCALARS)

# Sliding-window offsets along the level axis, and the epsilon added to the variance during normalisation.
WINDOW_OFFSETS = (-1, 0, 1, 2)
NORM_EPSILON = 1e-6

# Vapour, liquid and ice inputs. The target at target_idx i is the tendency of the water input at pos i.
WATER = range(POSITIONS["state_q0001_0"], POSITIONS["state_u_0"])
WATER_NAMES = INPUT_NAMES[WATER.start : WATER.stop]
