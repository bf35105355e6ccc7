"""Report plans: the yearly, monthly and ranked reports over typed readings."""
