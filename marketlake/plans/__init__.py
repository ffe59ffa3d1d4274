"""Plans that compose operators: staging, marts, reports, validation and builds."""
