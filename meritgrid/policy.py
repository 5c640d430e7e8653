"""Policy constants: subgroup labels, subject rules, cut points and weights.

Everything a rating depends on lives here so that a job can be re-run with a
different policy. The two presets, ``MODEL`` and ``PREVIEW``, are the two
published rating designs; they share most rules and differ in cut points,
the achievement indicator and how growth and designations are computed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

ALL = "All Students"
BHN = "Black/Hispanic/Native American"
ED = "Economically Disadvantaged"
SWD = "Students with Disabilities"
EL = "English Learners"
SUPER = "Super Subgroup"
BLACK = "Black"
HISPANIC = "Hispanic"
NATIVE = "Native American"
HPI = "Hawaiian/Pacific Islander"
ASIAN = "Asian"
WHITE = "White"

# The twelve canonical subgroups, in report order.
SUBGROUPS = (ALL, BHN, ED, SWD, EL, SUPER, BLACK, HISPANIC, NATIVE, HPI, ASIAN, WHITE)

# Historically underserved groups averaged into the subgroup score.
GAP_SUBGROUPS = (BHN, ED, SWD, EL, SUPER)

# Groups checked for targeted support, with the flag column for each.
TARGETED_SUBGROUPS = (
    (BHN, "ts_bhn"), (ED, "ts_ed"), (SWD, "ts_swd"), (EL, "ts_el"),
    (BLACK, "ts_black"), (HISPANIC, "ts_hispanic"), (NATIVE, "ts_native"),
    (HPI, "ts_hpi"), (ASIAN, "ts_asian"), (WHITE, "ts_white"),
)

# Test-file subgroup labels and the canonical label each maps to. Labels not
# listed here (Male, Female, Non-Economically Disadvantaged, ...) are dropped.
TEST_FILE_SUBGROUPS = {
    "All Students": ALL,
    "Black/Hispanic/Native American": BHN,
    "Economically Disadvantaged": ED,
    "Students with Disabilities": SWD,
    "Super Subgroup": SUPER,
    "Hispanic": HISPANIC,
    "Asian": ASIAN,
    "White": WHITE,
    "Black or African American": BLACK,
    "English Language Learners with T1/T2": EL,
    "English Learners with T1/T2": EL,
    "American Indian or Alaska Native": NATIVE,
    "Native Hawaiian or Other Pacific Islander": HPI,
}

# Every subgroup label the test file is expected to carry (the quality report
# counts rows with any other label).
KNOWN_TEST_FILE_LABELS = (
    "All Students", "Black/Hispanic/Native American", "Economically Disadvantaged",
    "Students with Disabilities", "English Language Learners with T1/T2",
    "English Learners with T1/T2", "Super Subgroup", "Black or African American", "Hispanic",
    "American Indian or Alaska Native", "Native Hawaiian or Other Pacific Islander", "Asian",
    "White",
)

# Subgroups measured by the participation test, with their test-file labels.
PARTICIPATION_SUBGROUPS = {
    "All Students": ALL,
    "Black/Hispanic/Native American": BHN,
    "Economically Disadvantaged": ED,
    "Students with Disabilities": SWD,
    "Super Subgroup": SUPER,
    "English Learners with T1/T2": EL,
}

# End-of-course exams by content area. Taken in grades 3-8 they count as the
# grade-level subject; in high school they roll up to the HS content area.
EOC_MATH = ("Algebra I", "Algebra II", "Geometry", "Integrated Math I", "Integrated Math II",
            "Integrated Math III")
EOC_ENGLISH = ("English I", "English II", "English III")
EOC_SCIENCE = ("Biology I", "Chemistry")
EOC_AREAS = (
    (EOC_MATH, "Math", "HS Math"),
    (EOC_ENGLISH, "ELA", "HS English"),
    (EOC_SCIENCE, "Science", "HS Science"),
)
US_HISTORY = "US History"
EOC_COURSES = EOC_MATH + EOC_ENGLISH + EOC_SCIENCE + (US_HISTORY,)
GRADE_LEVEL_SUBJECTS = ("Math", "ELA", "Science")
ACT = "ACT Composite"
GRADUATION = "Graduation Rate"
TEST_GRADES = tuple(str(g) for g in range(3, 13))
MIDDLE_GRADES = tuple(str(g) for g in range(3, 9))

# Subjects whose participation is tested (courses are not regrouped).
PARTICIPATION_SUBJECTS = GRADE_LEVEL_SUBJECTS + EOC_MATH + EOC_ENGLISH + EOC_SCIENCE

# Enrollment-spell grades that count for absenteeism.
SPELL_GRADES = ("K",) + tuple(f"{g:02d}" for g in range(1, 13))

# Ethnic-origin codes on enrollment spells.
ETHNIC_CODES = ((BLACK, "B"), (HISPANIC, "H"), (NATIVE, "N"), (HPI, "P"), (ASIAN, "A"), (WHITE, "W"))

# Disability-category columns of the student demographic extract.
DISABILITY_COLUMNS = ("p01", "p02", "p04", "p05", "p06", "p07", "p08", "p09", "p10", "p11",
                      "p12", "p13", "p14", "p15", "p17", "p18")
EL_COLUMNS = ("english_learner", "transitional_1", "transitional_2")

# Time-in-program codes of English-proficiency records and the whole years
# each stands for. A value of two blanks falls back to the record's grade.
TIME_IN_PROGRAM_YEARS = (
    (("<1", "0.1", "0.3", "0.5", "0.7", "3m", "8M"), 0),
    (("1y", "1+"), 1),
    (("2y", "2Y", "2+"), 2),
    (("3y", "3+"), 3),
    (("4y", "4+"), 4),
    (("5y", "5+"), 5),
    (("6y",), 6),
    (("7y",), 7),
    (("8y",), 8),
)
TIME_IN_PROGRAM_USE_GRADE = "  "

# Exit-rate denominator weight (in tenths) by years in the program:
# 0 -> 0.2, 1 -> 0.4, 2 -> 0.6, 3 -> 0.8, 4 -> 1.0, 5 or more (or unknown) -> 1.2.
EXIT_WEIGHT_TENTHS = (2, 4, 6, 8, 10)
EXIT_WEIGHT_TENTHS_LONG = 12

# Districts whose prior-year schools moved to successor districts:
# (dissolved district, successor district, school numbers that moved).
DISTRICT_SUCCESSORS = (
    (792, 793, (1, 6, 5, 195)),
    (792, 794, (3, 20, 30, 90, 150, 155, 7, 33, 95, 170, 25)),
    (792, 795, (8, 55, 60, 63, 65, 168, 183, 190)),
    (792, 796, (111, 109, 100, 70, 160)),
    (792, 797, (116,)),
    (792, 798, (130, 133, 123, 78)),
)

HS = "HS"
K8 = "K8"

LETTERS = ("A", "B", "C", "D", "F")
LETTER_POINTS = (("A", 4), ("B", 3), ("C", 2), ("D", 1), ("F", 0))
LEVEL_LETTERS = (("Level 5", "A"), ("Level 4", "B"), ("Level 3", "C"), ("Level 2", "D"),
                 ("Level 1", "F"))


@dataclass(frozen=True)
class Bands:
    """Cut points for A, B, C and D; anything beyond D is F.

    ``higher_is_better`` picks the direction: for rates where more is better a
    letter needs ``x >= cut``; for absence rates it needs ``x <= cut``.
    ``strict`` turns the comparisons into ``>`` / ``<``.
    """

    cuts: tuple
    higher_is_better: bool = True
    strict: bool = False


@dataclass(frozen=True)
class Weights:
    """Indicator weights in whole percent, per pool, with and without ELPA."""

    with_elpa: dict
    without_elpa: dict

    def weight(self, pool: str, indicator: str, has_elpa: bool) -> int | None:
        table = self.with_elpa if has_elpa else self.without_elpa
        return table.get(pool, {}).get(indicator)


INDICATORS = ("achievement", "growth", "grad", "ready_grad", "absenteeism", "elpa")

WEIGHTS = Weights(
    with_elpa={
        K8: {"achievement": 45, "growth": 35, "absenteeism": 10, "elpa": 10},
        HS: {"achievement": 30, "growth": 25, "grad": 5, "ready_grad": 20, "absenteeism": 10,
             "elpa": 10},
    },
    without_elpa={
        K8: {"achievement": 50, "growth": 40, "absenteeism": 10},
        HS: {"achievement": 35, "growth": 30, "grad": 5, "ready_grad": 20, "absenteeism": 10},
    },
)


@dataclass(frozen=True)
class Policy:
    name: str
    min_n: int = 30
    elpa_min_n: int = 10
    target_step: Fraction = Fraction(1, 16)
    target_step_double: Fraction = Fraction(1, 8)
    bottom_share: Fraction = Fraction(1, 20)
    blend_overall: Fraction = Fraction(3, 5)
    z: float = 1.96
    graduation: Bands = Bands((95, 90, 80, 67))
    achievement_rate: Bands = Bands((50, 45, 35, 25))
    achievement_percentile: Bands = Bands((80, 60, 40, 20))
    growth_index: Bands = Bands((2, 1, -1, -2))
    ready_graduate: Bands = Bands((40, 30, 25, 16))
    absence: dict = field(default_factory=dict)
    elpa_exit: Bands = Bands((36, 24, 12, 6))
    elpa_growth: Bands = Bands((60, 50, 40, 25))
    score: Bands = Bands((3, 2, 1, 0), strict=True)
    weights: Weights = WEIGHTS
    # Minimum total weight (percent) for a subgroup average to count toward
    # targeted support, per pool.
    targeted_min_weight: dict = field(default_factory=dict)
    # Whether the absenteeism target lowers (True) or raises the prior rate.
    absence_targets_reduce: bool = True
    elpa_growth_gain: str = "0.7"
    elpa_exit_level: float = 5.0


PREVIEW = Policy(
    name="preview",
    absence={K8: Bands((6, 9, 13, 20), higher_is_better=False),
             HS: Bands((10, 14, 20, 30), higher_is_better=False)},
    targeted_min_weight={K8: 60, HS: 70},
)

MODEL = Policy(
    name="model",
    ready_graduate=Bands((50, 40, 30, 25)),
    absence={K8: Bands((8, 12, 17, 24), higher_is_better=False),
             HS: Bands((8, 12, 17, 24), higher_is_better=False)},
    elpa_growth=Bands((70, 60, 45, 30)),
    targeted_min_weight={K8: 100, HS: 100},
)
