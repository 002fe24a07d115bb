"""Load plans: jobs that order their writes to multiple warehouse tables so reruns are safe."""
