"""Column expressions shared by every report and job. All of them run inside the JVM."""
