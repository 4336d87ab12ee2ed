"""SQL expressions for a trial's class label, sample weight and train/test split."""

from tiltwise.functions.scalars import double
from tiltwise.schema import FALL_ACTIVITY, FALL_WEIGHT, LAST_TRAINING_SUBJECT


def fall_column(fall_activity: int = FALL_ACTIVITY) -> str:
    """Build the ``fall`` column ('yes' or 'no') from ``activity``."""
    return f"IF(activity = {fall_activity}, 'yes', 'no') AS fall"


def label(fall_activity: int = FALL_ACTIVITY) -> str:
    """Build the ``label`` column, which encodes ``fall`` alphabetically: 0 = 'no', 1 = 'yes'."""
    return f"IF(activity = {fall_activity}, 1, 0) AS label"


def split(last_training_subject: int = LAST_TRAINING_SUBJECT) -> str:
    """Build the ``split`` column from ``subject``, so test subjects never leak into training."""
    return f"IF(subject <= {last_training_subject}, 'train', 'test') AS split"


def weight_column(fall_weight: float = FALL_WEIGHT) -> str:
    """Build the ``weight`` column from ``label``. A missed fall costs more than a false alarm."""
    return f"IF(label = 1, {double(fall_weight)}, 1D) AS weight"
