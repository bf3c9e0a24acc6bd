"""Credit risk jobs: repayment analysis and evaluation of models and scores."""
