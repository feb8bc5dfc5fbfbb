"""Skeleton constants (0-based)."""

# The 18 skeleton parts in index order.
PARTS = ("nose", "neck", "Rsho", "Relb", "Rwri", "Lsho", "Lelb", "Lwri", "Rhip", "Rkne", "Rank",
         "Lhip", "Lkne", "Lank", "Reye", "Leye", "Rear", "Lear")

# Part held by each of the 17 annotation slots (nose, eyes, ears, shoulders, elbows,
# wrists, hips, knees, ankles; left first in the annotation).
SLOT_TO_PART = (0, 15, 14, 17, 16, 5, 2, 6, 3, 7, 4, 11, 8, 12, 9, 13, 10)

# The part each of the 18 parts becomes when the image is flipped left to right.
FLIP_PARTS = (0, 1, 5, 6, 7, 2, 3, 4, 11, 12, 13, 8, 9, 10, 15, 14, 17, 16)

# Limbs as (part A, part B) in channel order; limb i uses channels 2i (x) and 2i + 1 (y).
LIMBS = ((1, 8), (8, 9), (9, 10), (1, 11), (11, 12), (12, 13), (1, 2), (2, 3), (3, 4), (2, 16),
         (1, 5), (5, 6), (6, 7), (5, 17), (1, 0), (0, 14), (0, 15), (14, 16), (15, 17))

# The same limbs, by index, in assembly order; the last two never start a person.
ASSEMBLY_ORDER = (6, 10, 7, 8, 11, 12, 0, 1, 2, 3, 4, 5, 14, 15, 17, 16, 18, 9, 13)

# Per-slot keypoint similarity constants (sigma) of the 17 annotation slots.
OKS_SIGMAS = (.026, .025, .025, .035, .035, .079, .079, .072, .072, .062, .062, .107, .107, .087, .087,
              .089, .089)

HEAT_CHANNEL_BASE = 38   # part p is channel 38 + p
N_CHANNELS = 57          # 38 limb-field channels, 18 part heats, 1 background
STRIDE = 8               # map cells are 8 x 8 pixels
INPUT_SIZE = 368         # training frame size in pixels
TARGET_SIZE = 46         # training target grid (368 / 8)
