"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from tallymill.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)
