-- SCD type 2 over employee changes with process-date intervals.
WITH lines AS (
    SELECT DISTINCT EmployeeID, FirstName, Country, Department, Salary, HireDate, Operation, ProcessDate,
           file_path, arrived_at, line_no
    FROM employee_feed
), clean AS (
    SELECT EmployeeID, FirstName, upper(Country) AS Country, Department, Salary, HireDate, Operation, ProcessDate,
           file_path, arrived_at, line_no
    FROM lines WHERE EmployeeID IS NOT NULL
), collapsed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY EmployeeID, ProcessDate ORDER BY
               coalesce(Operation = 'delete', false) DESC, arrived_at DESC, file_path DESC, line_no DESC) AS rn
        FROM clean) WHERE rn = 1
), linked AS (
    SELECT *, lead(ProcessDate) OVER (PARTITION BY EmployeeID ORDER BY ProcessDate) AS nxt FROM collapsed
), history AS (
    SELECT EmployeeID, FirstName, Country, Department, Salary, HireDate, ProcessDate,
           ProcessDate AS __START_AT, nxt AS __END_AT
    FROM linked WHERE NOT coalesce(Operation = 'delete', false)
)
SELECT * FROM history
