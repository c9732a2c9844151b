"""Diagnosis codes recorded by the service and the coarser classes predicted by its photo classifier."""

# Normal, diabetic retinopathy, glaucoma, cataract, age-related macular disease, hypertension, myopia, other.
LETTERS = ("N", "D", "G", "C", "A", "H", "M", "O")
NORMAL = "N"
DISEASES = tuple(letter for letter in LETTERS if letter != NORMAL)

# Maps each diagnosis code to its class in the prediction service.
SERVING_CLASS_OF = {
    "N": "Normal",
    "D": "Retinal Vascular",
    "G": "Optic Nerve",
    "C": "Lens",
    "A": "Macular/Retinal",
    "H": "Retinal Vascular",
    "M": "Macular/Retinal",
    "O": "Other",
}
SERVING_CLASSES = tuple(sorted(set(SERVING_CLASS_OF.values())))

EYES = ("left", "right")


def flag_column_name(letter: str) -> str:
    """Return the name of the exam column that flags a diagnosis."""
    return f"flag_{letter.lower()}"


def total_column_name(letter: str) -> str:
    """Return the name of the summary column that sums a diagnosis's flags."""
    return f"total_{letter.lower()}"


FLAG_COLUMNS = tuple(flag_column_name(letter) for letter in LETTERS)
TOTAL_COLUMNS = tuple(total_column_name(letter) for letter in LETTERS)
