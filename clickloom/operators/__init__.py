"""Reusable DataFrame transformations shared by the jobs.

All of them assume skewed data: one session, user, ad or product may account for many of the rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
