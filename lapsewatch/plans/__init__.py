"""Multi-step jobs that write to a warehouse. Each can be rerun or resumed."""
