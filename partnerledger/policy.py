"""Business rule settings and default run times for the partner programme."""

from dataclasses import dataclass
from datetime import date, datetime, time
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Business rule settings for reports and jobs. Pass a modified copy as ``policy=`` to override them."""

    # Default commission rate, in percent, for partners without a custom rate.
    standard_rate: Decimal = Decimal("15.00")
    # Days after a stay before it becomes billable, and hours from invoicing to the due date.
    billing_wait_days: int = 30
    payment_term_hours: int = 72
    # Grace periods before a form or payment is overdue, and the suppression window for duplicate alerts.
    form_grace_days: int = 3
    payment_grace_days: int = 7
    alert_quiet_days: int = 1
    # Days of the month on which partners are billed and on which their forms are due.
    billing_day: int = 10
    deadline_day: int = 15
    # Email or document lines written per task. Affects parallelism only, never the rendered text.
    lines_per_part: int = 5000
    # Sender details, form URL and currency shown in emails and invoices.
    sender_name: str = "Partner Programme"
    sender_email: str = "partners@example.org"
    form_url: str = "https://partners.example.org/verify/"
    currency: str = "USD"

    def __post_init__(self) -> None:
        if not (1 <= self.billing_day <= 28 and 1 <= self.deadline_day <= 28):
            raise ValueError(
                "billing_day and deadline_day must be days that every month has"
            )
        if self.lines_per_part < 1:
            raise ValueError("a part must hold at least one line")


DEFAULT_POLICY = Policy()

# The system clock is never read, so runs are reproducible. These defaults apply when the caller
# does not pass a business date or run time.
TODAY = date(2025, 6, 15)
INTAKE_TIME = datetime.combine(TODAY, time(8))
MAILING_TIME = datetime.combine(TODAY, time(9))
BILLING_TIME = datetime.combine(TODAY, time(10))
ALERT_TIME = datetime.combine(TODAY, time(11))
PAYMENT_CHECK_TIME = datetime.combine(TODAY, time(14))
