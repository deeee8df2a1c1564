"""The house-price jobs: each public function here takes a session and the
folder holding the raw tables and returns the job's result as a DataFrame."""
