"""Models trained on the feeds. Predictive models train only on earlier statements and return the
ground truth, where known, alongside each prediction for evaluation.
"""
