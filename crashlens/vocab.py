"""Code vocabularies used by the crash analyses.

Matching against these lists is exact: case-sensitive and untrimmed, because the
extracts store codes as upper-case labels and the analyses treat any other spelling
as a different code.
"""

# Body styles counted as two-wheelers.
TWO_WHEELERS = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Body styles counted as cars by the alcohol analyses.
CARS = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "POLICE CAR/TRUCK",
    "SPORT UTILITY VEHICLE",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
    "VAN",
)

# Body styles counted as cars by the heavy-damage analyses: the cars plus pickups.
CARS_AND_PICKUPS = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "POLICE CAR/TRUCK",
    "PICKUP",
    "SPORT UTILITY VEHICLE",
    "NEV-NEIGHBORHOOD ELECTRIC VEHICLE",
    "VAN",
)

# Driver licence classes that count as a valid licence.
LICENCE_CLASSES = (
    "CLASS A",
    "CLASS B",
    "CLASS C",
    "CLASS M",
    "CLASS A AND M",
    "CLASS B AND M",
    "CLASS C AND M",
)

# Driver licence types that count as licensed (note the full stop).
LICENCE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Injury severities that count as a casualty (injured or killed).
CASUALTY = (
    "KILLED",
    "NON-INCAPACITATING INJURY",
    "POSSIBLE INJURY",
    "INCAPACITATING INJURY",
)

# Injury severities that count as a non-fatal injury.
INJURED = (
    "INCAPACITATING INJURY",
    "NON-INCAPACITATING INJURY",
    "POSSIBLE INJURY",
)

# Damage-scale ratings above level 4.
HEAVY_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Contributing-factor codes that name alcohol.
ALCOHOL_FACTORS = ("UNDER INFLUENCE - ALCOHOL", "HAD BEEN DRINKING")

# Labels with special meaning.
NOT_APPLICABLE = "NA"
UNKNOWN = "UNKNOWN"
NOT_STATED = "-1"
KILLED = "KILLED"
UNLICENSED = "UNLICENSED"
MOTORCYCLE_DRIVER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"

# Driver age bands: (label, lowest age, highest age), bounds inclusive; the last is open.
AGE_BANDS = (
    ("0-15", 0, 15),
    ("16-20", 16, 20),
    ("21-24", 21, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-74", 65, 74),
    ("75+", 75, None),
)
