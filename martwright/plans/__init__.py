"""End-to-end batch jobs that can be rerun or resumed."""
