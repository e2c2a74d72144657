"""Table specs and the runnable jobs and reports that take a session and a zone root."""
