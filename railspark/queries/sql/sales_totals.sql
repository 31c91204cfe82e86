select count(*) as total_tickets, sum(ticket_price)::decimal(20, 2) as total_revenue from ticket
