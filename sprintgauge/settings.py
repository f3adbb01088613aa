"""Run configuration: the as-of time, issue tracker vocabulary and alert thresholds."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Vocabulary:
    """The issue tracker's case-sensitive values for statuses, priorities, issue types and backlog flags."""

    done: tuple[str, ...] = ("Done", "APPROVE DEFINITION OF DONE")
    not_done: tuple[str, ...] = (
        "Open",
        "Ready For Sprint",
        "Development",
        "Hold",
        "Approved",
        "Unresolved",
    )
    hold: str = "Hold"
    high_priority: tuple[str, ...] = ("Highest", "Very High", "High")
    medium_priority: tuple[str, ...] = ("Medium",)
    low_priority: tuple[str, ...] = ("Lowest", "Low")
    story: str = "Story"
    task: str = "Task"
    bug: str = "Bug"
    in_sprint: str = "N"
    shelved: str = "Y"


@dataclass(frozen=True)
class Thresholds:
    """Classification and alert thresholds. Workload thresholds are fractions of capacity and are exclusive.

    Attributes:
        underallocated: a whole sprint, or a manager across all sprints, is underallocated below this.
        unused: unused points for a sprint or manager are reported below this.
        team_underallocated: replaces both `underallocated` and `unused` for one manager's team in one sprint.
        member_underallocated: a member is underallocated below this.
        overload: a member's workload triggers an alert above this.
        grace_days: work created more than this many whole days into a sprint is scope creep.
        danger_rate: completion percentages below this fall in the danger band.
        warning_rate: completion percentages below this, but not below `danger_rate`, fall in the warning band.
        late_load_hours: a snapshot loaded more than this many hours after extraction is late.
    """

    underallocated: float = 0.9
    unused: float = 0.8
    team_underallocated: float = 0.7
    member_underallocated: float = 0.7
    overload: float = 1.3
    grace_days: int = 5
    danger_rate: float = 70.0
    warning_rate: float = 90.0
    late_load_hours: int = 24


@dataclass(frozen=True)
class Generation:
    """Generation parameters sent to the language model with every prompt. Changing any triggers new requests.

    Attributes:
        model_name: the model to use when the service offers several.
    """

    max_output_tokens: int = 8094
    temperature: float = 0
    top_p: float = 0.7
    top_k: int = 15
    model_name: str | None = None


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        as_of: the run's reference time in UTC. It is fixed rather than read from the system clock, so
            results are consistent and reproducible. The CLI defaults to the start of the current day.
        strict_points: fail on a non-numeric estimate instead of treating it as missing.
        latest_first: use only each issue's latest snapshot. By default, an issue moved to the backlog
            or to an assignee outside the capacity plan still counts in its last planned state.
        completion_in_points: divide done points by assigned points. By default the sprint, manager
            and member analyses divide the number of done issues by assigned points.
        max_group_rows: the maximum number of rows per key that a single task may sort.
        page_size: the maximum number of entries in a nested list of issues, labels, members or teams. Longer
            lists are paginated across rows, and longer reports across messages. Set it when one group's
            list would be too large for a single row; pagination is disabled by default.
    """

    as_of: datetime = datetime(2025, 5, 8)
    vocabulary: Vocabulary = Vocabulary()
    thresholds: Thresholds = Thresholds()
    generation: Generation = Generation()
    strict_points: bool = False
    latest_first: bool = False
    completion_in_points: bool = False
    max_group_rows: int = 1_000_000
    page_size: int | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be a UTC time without a time zone, like the stored timestamps"
            )
        if self.page_size is not None and self.page_size < 1:
            raise ValueError("page_size must be at least 1")

    @property
    def run_date(self) -> date:
        return self.as_of.date()


DEFAULT_SETTINGS = Settings()
