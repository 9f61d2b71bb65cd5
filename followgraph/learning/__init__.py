"""Models trained on the follow graph and the follow event log."""
