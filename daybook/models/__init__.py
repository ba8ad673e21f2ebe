"""Models trained on cleaned plays. Models with a cut-off date never train on later plays."""
