"""DataFrame-in, DataFrame-out operators that the jobs in ``starling.plans`` compose."""
