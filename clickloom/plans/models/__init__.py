"""Predictive models trained on the logs.

Jobs with a ``cutoff`` train only on earlier days and return predictions alongside actuals for the
holdout period starting at the cutoff. A job saves its model under its own name in the ``model``
directory and scores with the saved copy, so the evaluated model is the one used for inference.
"""
