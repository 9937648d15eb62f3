"""MLlib models that impute missing registry values and cluster study sites."""
