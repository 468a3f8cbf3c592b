"""DataFrame-to-DataFrame operators of the light-curve pipeline and its reports."""
